-- Off-plan sales per project and month beside sales of ready units since the project's completion.
WITH counted AS (
    SELECT f.project_en, CAST(date_trunc('month', instance_date) AS DATE) AS month,
           count(*) FILTER (WHERE is_offplan_en = 'Off-Plan') AS offplan_deals,
           count(*) FILTER (WHERE is_offplan_en = 'Ready' AND CAST(instance_date AS DATE) >= completed_on) AS ready_deals
    FROM fct_deals f LEFT JOIN project_register r ON f.project_en = r.project_en
    WHERE group_en = 'Sales' AND f.project_en IS NOT NULL
    GROUP BY ALL
    HAVING offplan_deals + ready_deals > 0
)
SELECT *, sum(offplan_deals) OVER (PARTITION BY project_en ORDER BY month) AS offplan_to_date
FROM counted
