-- Null count per fact column.
SELECT column_name, total_rows, null_rows
FROM (
    SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*))
    FROM fct_deals
) UNPIVOT (null_rows FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
