-- The ten areas with the highest total value; ties by name.
SELECT CAST(row_number() OVER (ORDER BY total_value DESC NULLS LAST, area_en COLLATE "C") AS INTEGER) AS rank,
       area_en, deals, total_value
FROM (
    SELECT area_en, count(*) AS deals, CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value
    FROM fct_deals WHERE area_en IS NOT NULL GROUP BY area_en
)
QUALIFY rank <= 10
