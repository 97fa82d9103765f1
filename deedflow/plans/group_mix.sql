-- Monthly deals and value per transaction group, with the group's share of the month's deals.
WITH m AS (
    SELECT CAST(date_trunc('month', instance_date) AS DATE) AS month, group_en,
           count(*) AS deals, CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value
    FROM fct_deals GROUP BY ALL
)
SELECT month, group_en, deals, total_value, deals / sum(deals) OVER (PARTITION BY month) AS deal_share
FROM m
