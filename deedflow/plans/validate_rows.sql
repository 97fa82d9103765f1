-- One row per failed check of a landed row: missing key or unreadable event time.
WITH checked AS (
    SELECT run_id, page_no, row_no, INSTANCE_DATE AS raw_date,
           CASE WHEN TRANSACTION_NUMBER IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE TRANSACTION_NUMBER END AS TRANSACTION_NUMBER,
           CASE WHEN INSTANCE_DATE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INSTANCE_DATE END AS INSTANCE_DATE
    FROM deal_rows
)
SELECT run_id, page_no, row_no, 'missing_key' AS reason, CAST(NULL AS VARCHAR) AS raw_value
FROM checked WHERE TRANSACTION_NUMBER IS NULL
UNION ALL
SELECT run_id, page_no, row_no, 'bad_date', raw_date
FROM checked WHERE (CASE WHEN regexp_full_match(INSTANCE_DATE, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:[+-]\d{2}:\d{2})?)?')
                 THEN try_strptime(substr(INSTANCE_DATE, 1, 10) || ' ' || coalesce(nullif(substr(INSTANCE_DATE, 12, 8), ''), '00:00:00'),
                                   '%Y-%m-%d %H:%M:%S') END) IS NULL
