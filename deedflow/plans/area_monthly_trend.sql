-- Monthly deals and value per area with the change against the preceding calendar month.
WITH m AS (
    SELECT area_en, CAST(date_trunc('month', instance_date) AS DATE) AS month,
           count(*) AS deals, CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value
    FROM fct_deals WHERE area_en IS NOT NULL GROUP BY ALL
)
SELECT m.area_en, m.month, m.deals, m.total_value, p.total_value AS prev_total_value,
       CASE WHEN p.total_value <> 0
            THEN CAST(m.total_value AS DOUBLE) / CAST(p.total_value AS DOUBLE) - 1 END AS mom_change
FROM m LEFT JOIN m AS p
  ON p.area_en = m.area_en AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
