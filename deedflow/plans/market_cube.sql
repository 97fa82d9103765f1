-- Market totals for every combination of four attributes, with all subtotals.
WITH deals AS (
    SELECT CAST(date_trunc('month', instance_date) AS DATE) AS month, area_en, prop_type_en, group_en,
           project_en, trans_value, actual_area,
           trans_value IS NOT NULL AND actual_area > 0 AS priced
    FROM fct_deals
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(area_en) = 0 THEN 'area_en' END,
                 CASE WHEN grouping(prop_type_en) = 0 THEN 'prop_type_en' END,
                 CASE WHEN grouping(group_en) = 0 THEN 'group_en' END) AS grouped_by,
       month, area_en, prop_type_en, group_en, count(*) AS deals, sum(trans_value) AS total_value,
       count(DISTINCT project_en) AS projects,
       CAST(sum(trans_value) FILTER (WHERE priced) AS DOUBLE) / CAST(sum(actual_area) FILTER (WHERE priced) AS DOUBLE) AS price_per_sqm
FROM deals
GROUP BY CUBE (month, area_en, prop_type_en, group_en)
HAVING count(*) > 0
