-- The saved load cursor after each landed run in start order.
WITH landed AS (
    SELECT run_id, load_day, page_no, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
                THEN NULL ELSE COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) END
    FROM deal_rows
),
runs AS (
    SELECT l.run_id, r.started_at, r.target_day,
           NOT bool_or(TRANSACTION_NUMBER IS NULL OR (CASE WHEN regexp_full_match(INSTANCE_DATE, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:[+-]\d{2}:\d{2})?)?')
                 THEN try_strptime(substr(INSTANCE_DATE, 1, 10) || ' ' || coalesce(nullif(substr(INSTANCE_DATE, 12, 8), ''), '00:00:00'),
                                   '%Y-%m-%d %H:%M:%S') END) IS NULL) AS loaded
    FROM landed l JOIN load_runs r USING (run_id)
    GROUP BY ALL
),
start AS (
    SELECT max(try_strptime(substr(json_extract_string(workflow_settings, '$.last_loaded_ts'), 1, 10), '%Y-%m-%d')::DATE) AS day
    FROM wf_settings WHERE workflow_key = 'deals_origin_to_stg_workflow'
)
SELECT run_id, started_at, loaded,
       coalesce(last_value(CASE WHEN loaded THEN target_day END IGNORE NULLS)
                    OVER (ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                (SELECT day FROM start)) AS cursor_day
FROM runs
