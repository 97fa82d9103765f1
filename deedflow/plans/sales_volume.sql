-- Deal count and total value per day and per month of event time.
SELECT 'day' AS grain, CAST(instance_date AS DATE) AS period_start,
       count(*) AS deals, CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value
FROM fct_deals GROUP BY 1, 2
UNION ALL
SELECT 'month' AS grain, CAST(date_trunc('month', instance_date) AS DATE) AS period_start,
       count(*) AS deals, CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value
FROM fct_deals GROUP BY 1, 2
