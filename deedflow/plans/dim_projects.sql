-- Full build of dm_projects: distinct tuples over staging rows whose key is not null.
SELECT DISTINCT payload->>'PROJECT_EN' AS project_en, payload->>'MASTER_PROJECT_EN' AS master_project_en, payload->>'AREA_EN' AS area_en
FROM raw_deals WHERE payload->>'PROJECT_EN' IS NOT NULL
