-- Transactions where the stored fact and a full rebuild from staging disagree.
WITH b AS (
SELECT transaction_number,
       CASE WHEN regexp_full_match(INSTANCE_DATE, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:[+-]\d{2}:\d{2})?)?')
            THEN try_strptime(substr(INSTANCE_DATE, 1, 10) || ' ' || coalesce(nullif(substr(INSTANCE_DATE, 12, 8), ''), '00:00:00'),
                              '%Y-%m-%d %H:%M:%S')
            WHEN INSTANCE_DATE IS NOT NULL THEN error('unreadable INSTANCE_DATE: ' || INSTANCE_DATE) END AS instance_date,
       payload->>'GROUP_EN' AS group_en,
       payload->>'PROCEDURE_EN' AS procedure_en,
       payload->>'USAGE_EN' AS usage_en,
       payload->>'PROP_TYPE_EN' AS prop_type_en,
       payload->>'PROP_SB_TYPE_EN' AS prop_sb_type_en,
       payload->>'ROOMS_EN' AS rooms_en,
       payload->>'PARKING' AS parking,
       CAST(payload->>'TRANS_VALUE' AS DECIMAL(28, 10)) AS trans_value,
       CAST(payload->>'ACTUAL_AREA' AS DECIMAL(28, 10)) AS actual_area,
       CAST(payload->>'PROCEDURE_AREA' AS DECIMAL(28, 10)) AS procedure_area,
       payload->>'IS_OFFPLAN_EN' AS is_offplan_en,
       payload->>'IS_FREE_HOLD_EN' AS is_free_hold_en,
       CAST(regexp_replace(payload->>'TOTAL_BUYER', '^(\s*[+-]?\d+)\.0+(\s*)$', '\1\2') AS INTEGER) AS total_buyer,
       CAST(regexp_replace(payload->>'TOTAL_SELLER', '^(\s*[+-]?\d+)\.0+(\s*)$', '\1\2') AS INTEGER) AS total_seller,
       payload->>'PROJECT_EN' AS project_en,
       payload->>'MASTER_PROJECT_EN' AS master_project_en,
       payload->>'AREA_EN' AS area_en,
       payload->>'NEAREST_METRO_EN' AS nearest_metro_en,
       payload->>'NEAREST_MALL_EN' AS nearest_mall_en,
       payload->>'NEAREST_LANDMARK_EN' AS nearest_landmark_en,
       source_loaded_at,
       ingestion_id
FROM (SELECT *, payload->>'INSTANCE_DATE' AS INSTANCE_DATE FROM raw_deals)
)
SELECT coalesce(s.transaction_number, b.transaction_number) AS transaction_number,
       CASE WHEN b.transaction_number IS NULL THEN 'extra'
            WHEN s.transaction_number IS NULL THEN 'missing' ELSE 'changed' END AS status,
       CASE WHEN s.transaction_number IS NOT NULL AND b.transaction_number IS NOT NULL
            THEN concat_ws(',',
                 CASE WHEN s.instance_date IS DISTINCT FROM b.instance_date THEN 'instance_date' END,
                 CASE WHEN s.group_en IS DISTINCT FROM b.group_en THEN 'group_en' END,
                 CASE WHEN s.procedure_en IS DISTINCT FROM b.procedure_en THEN 'procedure_en' END,
                 CASE WHEN s.usage_en IS DISTINCT FROM b.usage_en THEN 'usage_en' END,
                 CASE WHEN s.prop_type_en IS DISTINCT FROM b.prop_type_en THEN 'prop_type_en' END,
                 CASE WHEN s.prop_sb_type_en IS DISTINCT FROM b.prop_sb_type_en THEN 'prop_sb_type_en' END,
                 CASE WHEN s.rooms_en IS DISTINCT FROM b.rooms_en THEN 'rooms_en' END,
                 CASE WHEN s.parking IS DISTINCT FROM b.parking THEN 'parking' END,
                 CASE WHEN s.trans_value IS DISTINCT FROM b.trans_value THEN 'trans_value' END,
                 CASE WHEN s.actual_area IS DISTINCT FROM b.actual_area THEN 'actual_area' END,
                 CASE WHEN s.procedure_area IS DISTINCT FROM b.procedure_area THEN 'procedure_area' END,
                 CASE WHEN s.is_offplan_en IS DISTINCT FROM b.is_offplan_en THEN 'is_offplan_en' END,
                 CASE WHEN s.is_free_hold_en IS DISTINCT FROM b.is_free_hold_en THEN 'is_free_hold_en' END,
                 CASE WHEN s.total_buyer IS DISTINCT FROM b.total_buyer THEN 'total_buyer' END,
                 CASE WHEN s.total_seller IS DISTINCT FROM b.total_seller THEN 'total_seller' END,
                 CASE WHEN s.project_en IS DISTINCT FROM b.project_en THEN 'project_en' END,
                 CASE WHEN s.master_project_en IS DISTINCT FROM b.master_project_en THEN 'master_project_en' END,
                 CASE WHEN s.area_en IS DISTINCT FROM b.area_en THEN 'area_en' END,
                 CASE WHEN s.nearest_metro_en IS DISTINCT FROM b.nearest_metro_en THEN 'nearest_metro_en' END,
                 CASE WHEN s.nearest_mall_en IS DISTINCT FROM b.nearest_mall_en THEN 'nearest_mall_en' END,
                 CASE WHEN s.nearest_landmark_en IS DISTINCT FROM b.nearest_landmark_en THEN 'nearest_landmark_en' END,
                 CASE WHEN s.source_loaded_at IS DISTINCT FROM b.source_loaded_at THEN 'source_loaded_at' END,
                 CASE WHEN s.ingestion_id IS DISTINCT FROM b.ingestion_id THEN 'ingestion_id' END) END AS changed_columns
FROM fct_deals s FULL JOIN b ON s.transaction_number = b.transaction_number
WHERE s.transaction_number IS NULL OR b.transaction_number IS NULL
   OR s.instance_date IS DISTINCT FROM b.instance_date
   OR s.group_en IS DISTINCT FROM b.group_en
   OR s.procedure_en IS DISTINCT FROM b.procedure_en
   OR s.usage_en IS DISTINCT FROM b.usage_en
   OR s.prop_type_en IS DISTINCT FROM b.prop_type_en
   OR s.prop_sb_type_en IS DISTINCT FROM b.prop_sb_type_en
   OR s.rooms_en IS DISTINCT FROM b.rooms_en
   OR s.parking IS DISTINCT FROM b.parking
   OR s.trans_value IS DISTINCT FROM b.trans_value
   OR s.actual_area IS DISTINCT FROM b.actual_area
   OR s.procedure_area IS DISTINCT FROM b.procedure_area
   OR s.is_offplan_en IS DISTINCT FROM b.is_offplan_en
   OR s.is_free_hold_en IS DISTINCT FROM b.is_free_hold_en
   OR s.total_buyer IS DISTINCT FROM b.total_buyer
   OR s.total_seller IS DISTINCT FROM b.total_seller
   OR s.project_en IS DISTINCT FROM b.project_en
   OR s.master_project_en IS DISTINCT FROM b.master_project_en
   OR s.area_en IS DISTINCT FROM b.area_en
   OR s.nearest_metro_en IS DISTINCT FROM b.nearest_metro_en
   OR s.nearest_mall_en IS DISTINCT FROM b.nearest_mall_en
   OR s.nearest_landmark_en IS DISTINCT FROM b.nearest_landmark_en
   OR s.source_loaded_at IS DISTINCT FROM b.source_loaded_at
   OR s.ingestion_id IS DISTINCT FROM b.ingestion_id
