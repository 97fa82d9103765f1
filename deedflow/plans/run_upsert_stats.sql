-- How the staging upsert treats each landed run applied in start order.
WITH landed AS (
    SELECT run_id, load_day, page_no, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
                THEN NULL ELSE COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) END
    FROM deal_rows
),
runs AS (
    SELECT l.run_id, r.started_at, count(*) AS rows_fetched, count(DISTINCT l.TRANSACTION_NUMBER) AS distinct_keys,
           NOT bool_or(l.TRANSACTION_NUMBER IS NULL OR (CASE WHEN regexp_full_match(INSTANCE_DATE, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:[+-]\d{2}:\d{2})?)?')
                 THEN try_strptime(substr(INSTANCE_DATE, 1, 10) || ' ' || coalesce(nullif(substr(INSTANCE_DATE, 12, 8), ''), '00:00:00'),
                                   '%Y-%m-%d %H:%M:%S') END) IS NULL) AS loaded
    FROM landed l JOIN load_runs r USING (run_id)
    GROUP BY ALL
),
win AS (
    SELECT l.*, r.started_at FROM landed l JOIN runs r USING (run_id)
    WHERE r.loaded
    QUALIFY row_number() OVER (PARTITION BY l.run_id, l.TRANSACTION_NUMBER ORDER BY l.page_no DESC, l.row_no DESC) = 1
),
docs AS (
    SELECT run_id, started_at, TRANSACTION_NUMBER AS transaction_number, json_object(
               'TRANSACTION_NUMBER', TRANSACTION_NUMBER, 'INSTANCE_DATE', INSTANCE_DATE, 'GROUP_EN', GROUP_EN,
               'PROCEDURE_EN', PROCEDURE_EN, 'IS_OFFPLAN_EN', IS_OFFPLAN_EN, 'IS_FREE_HOLD_EN', IS_FREE_HOLD_EN,
               'USAGE_EN', USAGE_EN, 'AREA_EN', AREA_EN, 'PROP_TYPE_EN', PROP_TYPE_EN, 'PROP_SB_TYPE_EN', PROP_SB_TYPE_EN,
               'TRANS_VALUE', TRANS_VALUE, 'PROCEDURE_AREA', PROCEDURE_AREA, 'ACTUAL_AREA', ACTUAL_AREA,
               'ROOMS_EN', ROOMS_EN, 'PARKING', PARKING, 'NEAREST_METRO_EN', NEAREST_METRO_EN,
               'NEAREST_MALL_EN', NEAREST_MALL_EN, 'NEAREST_LANDMARK_EN', NEAREST_LANDMARK_EN,
               'TOTAL_BUYER', TOTAL_BUYER, 'TOTAL_SELLER', TOTAL_SELLER,
               'MASTER_PROJECT_EN', MASTER_PROJECT_EN, 'PROJECT_EN', PROJECT_EN) AS doc
    FROM win
),
hist AS (
    SELECT d.*, lag(d.doc) OVER w AS earlier_doc, lag(d.run_id) OVER w AS earlier_run, s.payload AS staged_doc
    FROM docs d LEFT JOIN raw_deals s USING (transaction_number)
    WINDOW w AS (PARTITION BY d.transaction_number ORDER BY d.started_at)
),
cmp AS (
    SELECT run_id, earlier_run IS NOT NULL OR staged_doc IS NOT NULL AS held,
           CASE WHEN earlier_run IS NOT NULL THEN earlier_doc ELSE staged_doc END AS old_doc, doc
    FROM hist
),
flat AS (
    SELECT c.run_id, c.held,
           (SELECT list((key, CASE WHEN type = 'VARCHAR' THEN value ->> '$' WHEN type = 'NULL' THEN NULL
                                   ELSE CAST(value AS VARCHAR) END) ORDER BY key)
            FROM json_each(c.old_doc)) AS old_entries,
           (SELECT list((key, CASE WHEN type = 'VARCHAR' THEN value ->> '$' WHEN type = 'NULL' THEN NULL
                                   ELSE CAST(value AS VARCHAR) END) ORDER BY key)
            FROM json_each(c.doc)) AS new_entries
    FROM cmp c
),
per_run AS (
    SELECT run_id,
           count(*) FILTER (WHERE NOT held) AS inserted,
           count(*) FILTER (WHERE held AND old_entries IS DISTINCT FROM new_entries) AS updated,
           count(*) FILTER (WHERE held AND old_entries IS NOT DISTINCT FROM new_entries) AS unchanged
    FROM flat GROUP BY run_id
)
SELECT r.run_id, r.started_at, r.loaded, r.rows_fetched, r.distinct_keys,
       CASE WHEN r.loaded THEN coalesce(p.inserted, 0) ELSE 0 END AS inserted,
       CASE WHEN r.loaded THEN coalesce(p.updated, 0) ELSE 0 END AS updated,
       CASE WHEN r.loaded THEN coalesce(p.unchanged, 0) ELSE 0 END AS unchanged
FROM runs r LEFT JOIN per_run p USING (run_id)
