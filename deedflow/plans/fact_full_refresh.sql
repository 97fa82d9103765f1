-- The fact rebuilt from the whole staging table.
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
