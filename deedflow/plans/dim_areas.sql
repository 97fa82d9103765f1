-- Full build of dm_areas: distinct tuples over staging rows whose key is not null.
SELECT DISTINCT payload->>'AREA_EN' AS area_en, payload->>'NEAREST_METRO_EN' AS nearest_metro_en, payload->>'NEAREST_MALL_EN' AS nearest_mall_en, payload->>'NEAREST_LANDMARK_EN' AS nearest_landmark_en
FROM raw_deals WHERE payload->>'AREA_EN' IS NOT NULL
