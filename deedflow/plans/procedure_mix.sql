-- Monthly deals and value per registration procedure, with the share of the month's value.
WITH m AS (
    SELECT CAST(date_trunc('month', instance_date) AS DATE) AS month, procedure_en,
           count(*) AS deals, CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value
    FROM fct_deals GROUP BY ALL
)
SELECT month, procedure_en, deals, total_value,
       CASE WHEN sum(total_value) OVER (PARTITION BY month) <> 0
            THEN CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER (PARTITION BY month) AS DOUBLE) END AS value_share
FROM m
