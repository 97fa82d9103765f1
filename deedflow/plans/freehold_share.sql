-- Monthly share of freehold deals per area.
SELECT CAST(date_trunc('month', instance_date) AS DATE) AS month, area_en, count(*) AS deals,
       count(*) FILTER (WHERE is_free_hold_en = 'Free Hold') AS freehold_deals,
       count(*) FILTER (WHERE is_free_hold_en = 'Free Hold') / count(*) AS freehold_share
FROM fct_deals WHERE area_en IS NOT NULL
GROUP BY ALL
