-- Full build of dm_property_types: distinct tuples over staging rows whose key is not null.
SELECT DISTINCT payload->>'PROP_TYPE_EN' AS prop_type_en, payload->>'PROP_SB_TYPE_EN' AS prop_sb_type_en
FROM raw_deals WHERE payload->>'PROP_TYPE_EN' IS NOT NULL
