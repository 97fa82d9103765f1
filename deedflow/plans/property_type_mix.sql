-- Count, value and share of all value per property type and subtype.
WITH g AS (
    SELECT prop_type_en, prop_sb_type_en, count(*) AS deals,
           CAST(sum(trans_value) AS DECIMAL(38, 10)) AS total_value
    FROM fct_deals GROUP BY ALL
)
SELECT prop_type_en, prop_sb_type_en, deals, total_value,
       CASE WHEN sum(total_value) OVER () <> 0
            THEN CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER () AS DOUBLE) END AS value_share
FROM g
