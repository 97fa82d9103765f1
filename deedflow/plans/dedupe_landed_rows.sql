-- One copy of every landed row (run, page, row).
SELECT DISTINCT ON (run_id, page_no, row_no) * FROM deal_rows
