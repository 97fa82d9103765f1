-- Landed cells a fact build would reject, one row per cell.
WITH landed AS (
    SELECT run_id, load_day, page_no, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
                THEN NULL ELSE COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) END
    FROM deal_rows
),
cells AS (
    SELECT run_id, page_no, row_no, clock, column_name, raw_value
    FROM (SELECT *, (CASE WHEN regexp_full_match(INSTANCE_DATE, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:[+-]\d{2}:\d{2})?)?')
                 THEN try_strptime(substr(INSTANCE_DATE, 1, 10) || ' ' || coalesce(nullif(substr(INSTANCE_DATE, 12, 8), ''), '00:00:00'),
                                   '%Y-%m-%d %H:%M:%S') END) AS clock FROM landed)
    UNPIVOT (raw_value FOR column_name IN (TRANS_VALUE, ACTUAL_AREA, PROCEDURE_AREA, TOTAL_BUYER, TOTAL_SELLER, INSTANCE_DATE))
)
SELECT run_id, page_no, row_no, column_name, raw_value
FROM cells
WHERE CASE
    WHEN column_name IN ('TRANS_VALUE', 'ACTUAL_AREA', 'PROCEDURE_AREA')
        THEN NOT regexp_full_match(raw_value, '\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*')
    WHEN column_name IN ('TOTAL_BUYER', 'TOTAL_SELLER')
        THEN NOT regexp_full_match(raw_value, '\s*[+-]?\d+(\.0+)?\s*')
    ELSE clock IS NULL
END
