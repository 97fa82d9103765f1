-- The fact after one daily cycle: every valid landed run applied to staging in start order,
-- then staging rows loaded after the fact's newest load time typed and merged in by key.
WITH landed AS (
    SELECT run_id, load_day, page_no, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
                THEN NULL ELSE COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) END
    FROM deal_rows
),
flagged AS (
    SELECT l.*, r.started_at, l.TRANSACTION_NUMBER IS NULL OR (CASE WHEN regexp_full_match(INSTANCE_DATE, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:[+-]\d{2}:\d{2})?)?')
                 THEN try_strptime(substr(INSTANCE_DATE, 1, 10) || ' ' || coalesce(nullif(substr(INSTANCE_DATE, 12, 8), ''), '00:00:00'),
                                   '%Y-%m-%d %H:%M:%S') END) IS NULL AS bad
    FROM landed l JOIN load_runs r USING (run_id)
),
valid AS (
    SELECT * FROM flagged
    WHERE run_id NOT IN (SELECT run_id FROM flagged WHERE bad)
),
win AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_NUMBER ORDER BY started_at DESC, run_id DESC, page_no DESC, row_no DESC) = 1
),
batch AS (
    SELECT TRANSACTION_NUMBER AS transaction_number,
           json_object(
               'TRANSACTION_NUMBER', TRANSACTION_NUMBER, 'INSTANCE_DATE', INSTANCE_DATE, 'GROUP_EN', GROUP_EN,
               'PROCEDURE_EN', PROCEDURE_EN, 'IS_OFFPLAN_EN', IS_OFFPLAN_EN, 'IS_FREE_HOLD_EN', IS_FREE_HOLD_EN,
               'USAGE_EN', USAGE_EN, 'AREA_EN', AREA_EN, 'PROP_TYPE_EN', PROP_TYPE_EN, 'PROP_SB_TYPE_EN', PROP_SB_TYPE_EN,
               'TRANS_VALUE', TRANS_VALUE, 'PROCEDURE_AREA', PROCEDURE_AREA, 'ACTUAL_AREA', ACTUAL_AREA,
               'ROOMS_EN', ROOMS_EN, 'PARKING', PARKING, 'NEAREST_METRO_EN', NEAREST_METRO_EN,
               'NEAREST_MALL_EN', NEAREST_MALL_EN, 'NEAREST_LANDMARK_EN', NEAREST_LANDMARK_EN,
               'TOTAL_BUYER', TOTAL_BUYER, 'TOTAL_SELLER', TOTAL_SELLER,
               'MASTER_PROJECT_EN', MASTER_PROJECT_EN, 'PROJECT_EN', PROJECT_EN) AS payload,
           started_at AT TIME ZONE 'UTC' AS source_loaded_at,
           regexp_replace(md5('deal_rows:' || run_id || ':' || page_no),
                          '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS ingestion_id
    FROM win
),
staged AS (
SELECT s.id,
       coalesce(b.transaction_number, s.transaction_number) AS transaction_number,
       CASE WHEN b.transaction_number IS NOT NULL THEN b.payload ELSE s.payload END AS payload,
       CASE WHEN b.transaction_number IS NOT NULL THEN b.source_loaded_at ELSE s.source_loaded_at END AS source_loaded_at,
       CASE WHEN b.transaction_number IS NOT NULL THEN b.ingestion_id ELSE s.ingestion_id END AS ingestion_id
FROM raw_deals s FULL JOIN batch b ON s.transaction_number = b.transaction_number
),
mark AS (SELECT max(source_loaded_at) AS m FROM fct_deals),
new_rows AS (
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
FROM (SELECT *, payload->>'INSTANCE_DATE' AS INSTANCE_DATE FROM staged WHERE (SELECT m FROM mark) IS NULL OR source_loaded_at > (SELECT m FROM mark))
)
SELECT transaction_number, instance_date, group_en, procedure_en, usage_en, prop_type_en, prop_sb_type_en, rooms_en, parking, trans_value, actual_area, procedure_area, is_offplan_en, is_free_hold_en, total_buyer, total_seller, project_en, master_project_en, area_en, nearest_metro_en, nearest_mall_en, nearest_landmark_en, source_loaded_at, ingestion_id
FROM fct_deals WHERE transaction_number NOT IN (SELECT transaction_number FROM new_rows)
UNION ALL
SELECT * FROM new_rows
