-- Per backfill or manual rerun: keys that no earlier fetch of its day and no staging row had.
WITH landed AS (
    SELECT run_id, load_day, page_no, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
                THEN NULL ELSE COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) END
    FROM deal_rows
),
k AS (
    SELECT DISTINCT l.run_id, l.TRANSACTION_NUMBER AS transaction_number, r.target_day, r.started_at
    FROM landed l JOIN load_runs r USING (run_id) WHERE l.TRANSACTION_NUMBER IS NOT NULL
),
reruns AS (
    SELECT DISTINCT r.run_id, r.target_day, r.started_at
    FROM deal_rows d JOIN load_runs r USING (run_id) WHERE r.run_trigger IN ('backfill', 'manual')
)
SELECT x.run_id, x.target_day, x.started_at,
       count(k.transaction_number) AS fetched_keys,
       count(k.transaction_number) FILTER (
           WHERE NOT EXISTS (SELECT 1 FROM k AS e WHERE e.transaction_number = k.transaction_number
                                 AND e.target_day = k.target_day AND e.started_at < k.started_at)
             AND NOT EXISTS (SELECT 1 FROM raw_deals s WHERE s.transaction_number = k.transaction_number)
       ) AS late_keys
FROM reruns x LEFT JOIN k USING (run_id)
GROUP BY ALL
