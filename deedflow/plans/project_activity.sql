-- Activity profile per project.
SELECT project_en, count(*) AS deals, min(instance_date) AS first_deal, max(instance_date) AS last_deal,
       count(*) FILTER (WHERE is_offplan_en = 'Off-Plan') AS offplan_deals,
       count(DISTINCT area_en) AS areas,
       CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value
FROM fct_deals WHERE project_en IS NOT NULL GROUP BY project_en
