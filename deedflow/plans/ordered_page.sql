-- First 1,000 rows of the scheduled run for 2025-06-16 in ascending event time.
WITH landed AS (
    SELECT run_id, load_day, page_no, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
                THEN NULL ELSE COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) END
    FROM deal_rows
),
r AS (SELECT run_id FROM load_runs WHERE run_trigger = 'schedule' AND target_day = DATE '2025-06-16'),
t AS (
    SELECT l.run_id, page_no, row_no, TRANSACTION_NUMBER, INSTANCE_DATE, (CASE WHEN regexp_full_match(INSTANCE_DATE, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:[+-]\d{2}:\d{2})?)?')
                 THEN try_strptime(substr(INSTANCE_DATE, 1, 10) || ' ' || coalesce(nullif(substr(INSTANCE_DATE, 12, 8), ''), '00:00:00'),
                                   '%Y-%m-%d %H:%M:%S') END) AS clock
    FROM landed l JOIN r USING (run_id)
)
SELECT CAST(row_number() OVER (ORDER BY clock, TRANSACTION_NUMBER COLLATE "C" NULLS FIRST, page_no, row_no) - 1 AS INTEGER) AS position,
       run_id, page_no, row_no, TRANSACTION_NUMBER, INSTANCE_DATE
FROM t WHERE clock IS NOT NULL
QUALIFY position < 1000
