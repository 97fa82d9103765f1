-- Every top-level staging payload field as text, one row per record and key.
SELECT r.id, j.key AS field,
       CASE WHEN j.type = 'VARCHAR' THEN j.value ->> '$'
            WHEN j.type = 'NULL' THEN NULL
            ELSE CAST(j.value AS VARCHAR) END AS value_text
FROM raw_deals r, json_each(r.payload) j
