-- dm_areas with every key group found in a fresh build replaced by the fresh tuples.
WITH n AS (
SELECT DISTINCT payload->>'AREA_EN' AS area_en, payload->>'NEAREST_METRO_EN' AS nearest_metro_en, payload->>'NEAREST_MALL_EN' AS nearest_mall_en, payload->>'NEAREST_LANDMARK_EN' AS nearest_landmark_en
FROM raw_deals WHERE payload->>'AREA_EN' IS NOT NULL
)
SELECT area_en, nearest_metro_en, nearest_mall_en, nearest_landmark_en FROM dm_areas WHERE area_en NOT IN (SELECT area_en FROM n)
UNION ALL
SELECT * FROM n
