-- Staging rows loaded strictly after the fact's newest load time (all rows for an empty fact).
SELECT id, transaction_number, source_loaded_at
FROM raw_deals
WHERE (SELECT max(source_loaded_at) FROM fct_deals) IS NULL
   OR source_loaded_at > (SELECT max(source_loaded_at) FROM fct_deals)
