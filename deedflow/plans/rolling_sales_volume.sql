-- Trailing 30-day deal count and value for every calendar day of the event range.
WITH d AS (
    SELECT CAST(instance_date AS DATE) AS day, count(*) AS deals, sum(trans_value) AS value
    FROM fct_deals GROUP BY 1
),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
)
SELECT days.day,
       CAST(coalesce(sum(d.deals), 0) AS BIGINT) AS deals_30d,
       CAST(coalesce(sum(d.value), 0) AS DECIMAL(38, 10)) AS value_30d
FROM days LEFT JOIN d ON d.day BETWEEN days.day - 29 AND days.day
GROUP BY days.day
