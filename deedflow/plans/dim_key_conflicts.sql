-- Dimension keys held by more than one row.
SELECT 'dm_areas' AS dimension, area_en AS key_value, count(*) AS tuples FROM dm_areas GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dm_projects', project_en, count(*) FROM dm_projects GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dm_property_types', prop_type_en, count(*) FROM dm_property_types GROUP BY 2 HAVING count(*) > 1
