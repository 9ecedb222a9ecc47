SELECT DISTINCT * FROM (
SELECT 'purchases' AS table_name, 'range:discount_pct' AS rule, lower(id) AS row_key, CAST(discount_pct AS INT) AS value FROM purchases WHERE discount_pct NOT BETWEEN 0 AND 100
UNION ALL
SELECT 'reviews', 'range:rating', lower(id), CAST(rating AS INT) FROM reviews WHERE rating NOT BETWEEN 1 AND 10)
