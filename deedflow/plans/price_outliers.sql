-- Deals whose price per square metre lies beyond three interquartile ranges of its area and type.
WITH q AS (
    SELECT transaction_number, area_en, prop_type_en,
           CAST(trans_value AS DOUBLE) / CAST(actual_area AS DOUBLE) AS ppsqm
    FROM fct_deals
    WHERE trans_value > 0 AND actual_area > 0 AND area_en IS NOT NULL AND prop_type_en IS NOT NULL
),
g AS (
    SELECT area_en, prop_type_en, quantile_cont(ppsqm, 0.25) AS q1, quantile_cont(ppsqm, 0.75) AS q3
    FROM q GROUP BY ALL HAVING count(*) >= 20
)
SELECT q.transaction_number, q.area_en, q.prop_type_en, q.ppsqm AS price_per_sqm, g.q1, g.q3
FROM q JOIN g USING (area_en, prop_type_en)
WHERE q.ppsqm < g.q1 - 3 * (g.q3 - g.q1) OR q.ppsqm > g.q3 + 3 * (g.q3 - g.q1)
