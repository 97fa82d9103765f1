-- Days that no load has settled, with the request that would fetch each again.
WITH checked AS (
    SELECT run_id, page_no, row_no, INSTANCE_DATE AS raw_date,
           CASE WHEN TRANSACTION_NUMBER IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE TRANSACTION_NUMBER END AS TRANSACTION_NUMBER,
           CASE WHEN INSTANCE_DATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INSTANCE_DATE END AS INSTANCE_DATE
    FROM deal_rows
),
rejected AS (
    SELECT DISTINCT run_id FROM checked
    WHERE TRANSACTION_NUMBER IS NULL
       OR (CASE WHEN regexp_full_match(INSTANCE_DATE, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:[+-]\d{2}:\d{2})?)?')
                 THEN try_strptime(substr(INSTANCE_DATE, 1, 10) || ' ' || coalesce(nullif(substr(INSTANCE_DATE, 12, 8), ''), '00:00:00'),
                                   '%Y-%m-%d %H:%M:%S') END) IS NULL
),
days AS (
    SELECT target_day AS day, count(*) AS runs, bool_or(run_id NOT IN (SELECT run_id FROM rejected)) AS settled
    FROM load_runs GROUP BY ALL
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(target_day), max(target_day), INTERVAL 1 DAY)) AS DATE) AS day FROM load_runs
)
SELECT day, CASE WHEN runs IS NULL THEN 'never_run' ELSE 'rejected' END AS reason, coalesce(runs, 0) AS rejected_runs,
       strftime(day, '%m/%d/%Y') AS request_date, strftime(day, '%Y-%m-%dT00:00:00+00:00') AS cursor_value
FROM calendar LEFT JOIN days USING (day)
WHERE NOT coalesce(settled, false)
