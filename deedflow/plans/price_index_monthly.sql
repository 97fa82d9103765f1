-- Monthly price per square metre, indexed to 100 in the earliest month.
WITH m AS (
    SELECT CAST(date_trunc('month', instance_date) AS DATE) AS month, count(*) AS deals,
           CAST(sum(trans_value) AS DOUBLE) / CAST(sum(actual_area) AS DOUBLE) AS price_per_sqm
    FROM fct_deals WHERE trans_value IS NOT NULL AND actual_area > 0 GROUP BY 1
)
SELECT month, deals, price_per_sqm,
       100 * price_per_sqm / first(price_per_sqm) OVER (ORDER BY month) AS index
FROM m
