-- Deals, mean size of sized deals and price per square metre per room category.
SELECT rooms_en, count(*) AS deals,
       count(*) FILTER (WHERE actual_area > 0) AS sized_deals,
       CAST(avg(actual_area) FILTER (WHERE actual_area > 0) AS DOUBLE) AS avg_actual_area,
       CAST(sum(trans_value) FILTER (WHERE actual_area > 0 AND trans_value IS NOT NULL) AS DOUBLE)
         / CAST(sum(actual_area) FILTER (WHERE actual_area > 0 AND trans_value IS NOT NULL) AS DOUBLE) AS price_per_sqm
FROM fct_deals GROUP BY rooms_en
