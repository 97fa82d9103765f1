-- The fact's newest load time and its row count.
SELECT max(source_loaded_at) AS mark, count(*) AS fact_rows FROM fct_deals
