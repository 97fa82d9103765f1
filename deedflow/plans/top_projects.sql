-- The ten projects with the highest total value; ties by name.
SELECT CAST(row_number() OVER (ORDER BY total_value DESC NULLS LAST, project_en COLLATE "C") AS INTEGER) AS rank,
       project_en, deals, total_value
FROM (
    SELECT project_en, count(*) AS deals, CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value
    FROM fct_deals WHERE project_en IS NOT NULL GROUP BY project_en
)
QUALIFY rank <= 10
