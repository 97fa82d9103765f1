-- dm_property_types with every key group found in a fresh build replaced by the fresh tuples.
WITH n AS (
SELECT DISTINCT payload->>'PROP_TYPE_EN' AS prop_type_en, payload->>'PROP_SB_TYPE_EN' AS prop_sb_type_en
FROM raw_deals WHERE payload->>'PROP_TYPE_EN' IS NOT NULL
)
SELECT prop_type_en, prop_sb_type_en FROM dm_property_types WHERE prop_type_en NOT IN (SELECT prop_type_en FROM n)
UNION ALL
SELECT * FROM n
