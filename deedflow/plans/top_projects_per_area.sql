-- The three projects with the highest total value within each area.
SELECT area_en, CAST(rank AS INTEGER) AS rank, project_en, deals, total_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY area_en ORDER BY total_value DESC NULLS LAST, project_en COLLATE "C") AS rank
    FROM (
        SELECT area_en, project_en, count(*) AS deals, CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value
        FROM fct_deals WHERE area_en IS NOT NULL AND project_en IS NOT NULL GROUP BY ALL
    )
)
WHERE rank <= 3
