-- Every deal valued by the median price of the ten latest comparable sales before it.
WITH ranked AS (
    SELECT d.transaction_number, d.trans_value, d.actual_area,
           CAST(s.trans_value AS DOUBLE) / CAST(s.actual_area AS DOUBLE) AS price,
           row_number() OVER (PARTITION BY d.transaction_number ORDER BY s.instance_date DESC, s.transaction_number DESC) AS place
    FROM fct_deals d
    JOIN fct_deals s ON s.area_en = d.area_en AND s.prop_sb_type_en = d.prop_sb_type_en
        AND s.rooms_en IS NOT DISTINCT FROM d.rooms_en AND s.instance_date < d.instance_date
    WHERE d.actual_area > 0 AND s.group_en = 'Sales' AND s.trans_value > 0 AND s.actual_area > 0
)
SELECT transaction_number, any_value(trans_value) AS trans_value, count(*) AS comparables,
       median(price) AS price_per_sqm, median(price) * CAST(any_value(actual_area) AS DOUBLE) AS estimated_value
FROM ranked WHERE place <= 10 GROUP BY transaction_number
