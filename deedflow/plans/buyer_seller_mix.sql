-- Monthly deals and value by transaction group, property type and number of buyers and sellers.
SELECT CAST(date_trunc('month', instance_date) AS DATE) AS month, group_en, prop_type_en, total_buyer, total_seller,
       count(*) AS deals, sum(trans_value) AS total_value
FROM fct_deals
GROUP BY ALL
