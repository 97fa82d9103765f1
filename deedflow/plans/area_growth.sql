-- Deal value change per area between the latest quarter and the one before.
WITH t AS (
    SELECT area_en, CAST(date_trunc('quarter', instance_date) AS DATE) AS quarter, trans_value,
           (SELECT CAST(date_trunc('quarter', max(instance_date)) AS DATE) FROM fct_deals) AS q_start
    FROM fct_deals
    WHERE area_en IS NOT NULL
)
SELECT area_en,
       count(*) FILTER (WHERE quarter = CAST(q_start - INTERVAL 3 MONTH AS DATE)) AS deals_p,
       count(*) FILTER (WHERE quarter = q_start) AS deals_q,
       CAST(sum(trans_value) FILTER (WHERE quarter = CAST(q_start - INTERVAL 3 MONTH AS DATE)) AS DECIMAL(38, 10)) AS value_p,
       CAST(sum(trans_value) FILTER (WHERE quarter = q_start) AS DECIMAL(38, 10)) AS value_q,
       CASE WHEN value_p <> 0 THEN CAST(value_q AS DOUBLE) / CAST(value_p AS DOUBLE) - 1 END AS growth
FROM t GROUP BY area_en
HAVING deals_p > 0 AND deals_q > 0
