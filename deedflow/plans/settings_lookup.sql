-- State documents of three requested workflow keys in the stg layer, or nulls when absent.
SELECT k.workflow_key, s.id IS NOT NULL AS found, s.id, s.workflow_settings
FROM (VALUES ('deals_origin_to_stg_workflow'), ('Deals_Origin_To_Stg_Workflow'), ('no_such_workflow')) AS k(workflow_key)
LEFT JOIN wf_settings s ON s.workflow_key = k.workflow_key
