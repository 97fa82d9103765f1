-- Which top-level keys staging payloads carry, how often non-null, and when.
SELECT j.key AS field, count(*) AS rows_with_key, count(*) FILTER (WHERE j.type <> 'NULL') AS rows_non_null,
       min(r.source_loaded_at) AS first_loaded_at, max(r.source_loaded_at) AS last_loaded_at
FROM raw_deals r, json_each(r.payload) j
GROUP BY j.key
