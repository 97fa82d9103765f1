-- Field-by-field changes each loaded run made to transactions staging already held.
WITH landed AS (
    SELECT run_id, load_day, page_no, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
                THEN NULL ELSE COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) END
    FROM deal_rows
),
runs AS (
    SELECT l.run_id, r.started_at, NOT bool_or(l.TRANSACTION_NUMBER IS NULL OR (CASE WHEN regexp_full_match(INSTANCE_DATE, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:[+-]\d{2}:\d{2})?)?')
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
held AS (
    SELECT run_id, transaction_number, doc,
           CASE WHEN earlier_run IS NOT NULL THEN earlier_doc ELSE staged_doc END AS old_doc
    FROM hist WHERE earlier_run IS NOT NULL OR staged_doc IS NOT NULL
),
old_fields AS (
    SELECT h.run_id, h.transaction_number, j.key AS field,
           CASE WHEN j.type = 'VARCHAR' THEN j.value ->> '$' WHEN j.type = 'NULL' THEN NULL ELSE CAST(j.value AS VARCHAR) END AS v
    FROM held h, json_each(h.old_doc) j
),
new_fields AS (
    SELECT h.run_id, h.transaction_number, j.key AS field,
           CASE WHEN j.type = 'VARCHAR' THEN j.value ->> '$' WHEN j.type = 'NULL' THEN NULL ELSE CAST(j.value AS VARCHAR) END AS v
    FROM held h, json_each(h.doc) j
)
SELECT coalesce(o.run_id, n.run_id) AS run_id, coalesce(o.transaction_number, n.transaction_number) AS transaction_number,
       coalesce(o.field, n.field) AS field, o.v AS old_value, n.v AS new_value
FROM old_fields o FULL JOIN new_fields n
  ON o.run_id = n.run_id AND o.transaction_number = n.transaction_number AND o.field = n.field
WHERE o.v IS DISTINCT FROM n.v
