-- Price per square metre by nearest metro station and property type, over sized deals with a value.
SELECT nearest_metro_en, prop_type_en, count(*) AS deals,
       CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value,
       CAST(sum(actual_area) AS DECIMAL(38, 10)) AS total_area,
       CAST(sum(trans_value) AS DOUBLE) / CAST(sum(actual_area) AS DOUBLE) AS price_per_sqm
FROM fct_deals
WHERE trans_value IS NOT NULL AND actual_area > 0 AND nearest_metro_en IS NOT NULL AND prop_type_en IS NOT NULL
GROUP BY ALL
