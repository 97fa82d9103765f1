-- Each resale of a unit with the sale before it.
WITH sales AS (
    SELECT u.unit_id, f.transaction_number, f.instance_date AS sold_at, f.trans_value AS price,
           row_number() OVER (PARTITION BY u.unit_id ORDER BY f.instance_date, f.transaction_number) AS place
    FROM fct_deals f JOIN deal_units u USING (transaction_number)
    WHERE f.group_en = 'Sales' AND f.trans_value > 0 AND u.unit_id IS NOT NULL
)
SELECT s.unit_id, s.transaction_number, s.sold_at, s.price,
       p.transaction_number AS previous_transaction, p.sold_at AS previous_sold_at, p.price AS previous_price,
       s.price - p.price AS gain, CAST(s.price - p.price AS DOUBLE) / CAST(p.price AS DOUBLE) AS gain_share
FROM sales s JOIN sales p ON p.unit_id = s.unit_id AND p.place = s.place - 1
