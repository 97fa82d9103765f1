-- Monthly share of off-plan deals by count and by value.
WITH m AS (
    SELECT CAST(date_trunc('month', instance_date) AS DATE) AS month,
           count(*) AS deals,
           count(*) FILTER (WHERE is_offplan_en = 'Off-Plan') AS offplan_deals,
           CAST(coalesce(sum(trans_value), 0) AS DECIMAL(38, 10)) AS total_value,
           CAST(coalesce(sum(trans_value) FILTER (WHERE is_offplan_en = 'Off-Plan'), 0) AS DECIMAL(38, 10)) AS offplan_value
    FROM fct_deals GROUP BY 1
)
SELECT month, deals, offplan_deals, offplan_deals / deals AS offplan_share, total_value, offplan_value,
       CASE WHEN total_value <> 0 THEN CAST(offplan_value AS DOUBLE) / CAST(total_value AS DOUBLE) END AS offplan_value_share
FROM m
