-- Area spellings whose normal form (NFC, lower case, white space collapsed) has several spellings.
WITH landed AS (
    SELECT run_id, load_day, page_no, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) IN (
                    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A',
                    '#NA', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
                THEN NULL ELSE COLUMNS(* EXCLUDE (run_id, load_day, page_no, row_no)) END
    FROM deal_rows
),
s AS (
    SELECT AREA_EN AS spelling, count(*) AS fetched_rows,
           trim(regexp_replace(lower(nfc_normalize(AREA_EN)), '\s+', ' ', 'g')) AS normal_form
    FROM landed WHERE AREA_EN IS NOT NULL GROUP BY AREA_EN
)
SELECT normal_form, spelling, fetched_rows FROM s
QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
