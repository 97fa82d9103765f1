-- Each landed row as a JSON object of its 22 source cells (null tokens as JSON null).
WITH landed AS (
    SELECT run_id, load_day, page_no, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
                THEN NULL ELSE COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) END
    FROM deal_rows
)
SELECT run_id, page_no, row_no, TRANSACTION_NUMBER AS transaction_number,
       json_object(
           'TRANSACTION_NUMBER', TRANSACTION_NUMBER, 'INSTANCE_DATE', INSTANCE_DATE, 'GROUP_EN', GROUP_EN,
           'PROCEDURE_EN', PROCEDURE_EN, 'IS_OFFPLAN_EN', IS_OFFPLAN_EN, 'IS_FREE_HOLD_EN', IS_FREE_HOLD_EN,
           'USAGE_EN', USAGE_EN, 'AREA_EN', AREA_EN, 'PROP_TYPE_EN', PROP_TYPE_EN, 'PROP_SB_TYPE_EN', PROP_SB_TYPE_EN,
           'TRANS_VALUE', TRANS_VALUE, 'PROCEDURE_AREA', PROCEDURE_AREA, 'ACTUAL_AREA', ACTUAL_AREA,
           'ROOMS_EN', ROOMS_EN, 'PARKING', PARKING, 'NEAREST_METRO_EN', NEAREST_METRO_EN,
           'NEAREST_MALL_EN', NEAREST_MALL_EN, 'NEAREST_LANDMARK_EN', NEAREST_LANDMARK_EN,
           'TOTAL_BUYER', TOTAL_BUYER, 'TOTAL_SELLER', TOTAL_SELLER,
           'MASTER_PROJECT_EN', MASTER_PROJECT_EN, 'PROJECT_EN', PROJECT_EN) AS payload
FROM landed
