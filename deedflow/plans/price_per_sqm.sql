-- Total value over total size per area, over deals with a value and a positive size.
SELECT area_en, count(*) AS deals,
       CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value,
       CAST(sum(actual_area) AS DECIMAL(38, 10)) AS total_area,
       CAST(sum(trans_value) AS DOUBLE) / CAST(sum(actual_area) AS DOUBLE) AS price_per_sqm
FROM fct_deals
WHERE trans_value IS NOT NULL AND actual_area > 0 AND area_en IS NOT NULL
GROUP BY area_en
