-- Each deal's area with the spelling that most deals of the place carry, the first in order on a tie.
WITH spellings AS (
    SELECT area_en, count(*) AS n, trim(regexp_replace(lower(nfc_normalize(area_en)), '\s+', ' ', 'g')) AS place
    FROM fct_deals WHERE area_en IS NOT NULL GROUP BY area_en
),
agreed AS (
    SELECT area_en, first_value(area_en) OVER (PARTITION BY place ORDER BY n DESC, area_en) AS agreed_area_en FROM spellings
)
SELECT transaction_number, area_en, agreed_area_en FROM fct_deals JOIN agreed USING (area_en)
