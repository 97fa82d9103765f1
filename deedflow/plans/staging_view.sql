-- The staging table's five columns; the payload compares as a JSON value.
SELECT id, transaction_number, payload, source_loaded_at, ingestion_id FROM raw_deals
