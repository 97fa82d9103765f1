-- Tuples present in only one of a stored dimension and its rebuild from staging.
SELECT 'dm_areas' AS dimension, area_en AS key_value, to_json([area_en, nearest_metro_en, nearest_mall_en, nearest_landmark_en]) AS tuple, 'stale' AS status
FROM (SELECT area_en, nearest_metro_en, nearest_mall_en, nearest_landmark_en FROM dm_areas EXCEPT SELECT DISTINCT payload->>'AREA_EN' AS area_en, payload->>'NEAREST_METRO_EN' AS nearest_metro_en, payload->>'NEAREST_MALL_EN' AS nearest_mall_en, payload->>'NEAREST_LANDMARK_EN' AS nearest_landmark_en FROM raw_deals WHERE payload->>'AREA_EN' IS NOT NULL)
UNION ALL
SELECT 'dm_areas', area_en, to_json([area_en, nearest_metro_en, nearest_mall_en, nearest_landmark_en]), 'missing'
FROM (SELECT DISTINCT payload->>'AREA_EN' AS area_en, payload->>'NEAREST_METRO_EN' AS nearest_metro_en, payload->>'NEAREST_MALL_EN' AS nearest_mall_en, payload->>'NEAREST_LANDMARK_EN' AS nearest_landmark_en FROM raw_deals WHERE payload->>'AREA_EN' IS NOT NULL EXCEPT SELECT area_en, nearest_metro_en, nearest_mall_en, nearest_landmark_en FROM dm_areas)
UNION ALL
SELECT 'dm_projects' AS dimension, project_en AS key_value, to_json([project_en, master_project_en, area_en]) AS tuple, 'stale' AS status
FROM (SELECT project_en, master_project_en, area_en FROM dm_projects EXCEPT SELECT DISTINCT payload->>'PROJECT_EN' AS project_en, payload->>'MASTER_PROJECT_EN' AS master_project_en, payload->>'AREA_EN' AS area_en FROM raw_deals WHERE payload->>'PROJECT_EN' IS NOT NULL)
UNION ALL
SELECT 'dm_projects', project_en, to_json([project_en, master_project_en, area_en]), 'missing'
FROM (SELECT DISTINCT payload->>'PROJECT_EN' AS project_en, payload->>'MASTER_PROJECT_EN' AS master_project_en, payload->>'AREA_EN' AS area_en FROM raw_deals WHERE payload->>'PROJECT_EN' IS NOT NULL EXCEPT SELECT project_en, master_project_en, area_en FROM dm_projects)
UNION ALL
SELECT 'dm_property_types' AS dimension, prop_type_en AS key_value, to_json([prop_type_en, prop_sb_type_en]) AS tuple, 'stale' AS status
FROM (SELECT prop_type_en, prop_sb_type_en FROM dm_property_types EXCEPT SELECT DISTINCT payload->>'PROP_TYPE_EN' AS prop_type_en, payload->>'PROP_SB_TYPE_EN' AS prop_sb_type_en FROM raw_deals WHERE payload->>'PROP_TYPE_EN' IS NOT NULL)
UNION ALL
SELECT 'dm_property_types', prop_type_en, to_json([prop_type_en, prop_sb_type_en]), 'missing'
FROM (SELECT DISTINCT payload->>'PROP_TYPE_EN' AS prop_type_en, payload->>'PROP_SB_TYPE_EN' AS prop_sb_type_en FROM raw_deals WHERE payload->>'PROP_TYPE_EN' IS NOT NULL EXCEPT SELECT prop_type_en, prop_sb_type_en FROM dm_property_types)
