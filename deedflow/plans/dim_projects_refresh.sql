-- dm_projects with every key group found in a fresh build replaced by the fresh tuples.
WITH n AS (
SELECT DISTINCT payload->>'PROJECT_EN' AS project_en, payload->>'MASTER_PROJECT_EN' AS master_project_en, payload->>'AREA_EN' AS area_en
FROM raw_deals WHERE payload->>'PROJECT_EN' IS NOT NULL
)
SELECT project_en, master_project_en, area_en FROM dm_projects WHERE project_en NOT IN (SELECT project_en FROM n)
UNION ALL
SELECT * FROM n
