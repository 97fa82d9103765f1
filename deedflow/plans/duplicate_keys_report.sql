-- Keys fetched more than once within a run, with distinct versions and the winning row.
WITH landed AS (
    SELECT run_id, load_day, page_no, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
                THEN NULL ELSE COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) END
    FROM deal_rows
)
SELECT run_id, TRANSACTION_NUMBER AS transaction_number, count(*) AS fetched_rows,
       count(DISTINCT (TRANSACTION_NUMBER, INSTANCE_DATE, GROUP_EN, PROCEDURE_EN, IS_OFFPLAN_EN, IS_FREE_HOLD_EN,
                       USAGE_EN, AREA_EN, PROP_TYPE_EN, PROP_SB_TYPE_EN, TRANS_VALUE, PROCEDURE_AREA, ACTUAL_AREA,
                       ROOMS_EN, PARKING, NEAREST_METRO_EN, NEAREST_MALL_EN, NEAREST_LANDMARK_EN, TOTAL_BUYER,
                       TOTAL_SELLER, MASTER_PROJECT_EN, PROJECT_EN)) AS versions,
       arg_max(page_no, (page_no, row_no)) AS winner_page_no,
       arg_max(row_no, (page_no, row_no)) AS winner_row_no
FROM landed WHERE TRANSACTION_NUMBER IS NOT NULL
GROUP BY run_id, TRANSACTION_NUMBER
HAVING count(*) > 1
