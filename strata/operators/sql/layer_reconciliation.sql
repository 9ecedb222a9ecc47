SELECT 'source' AS layer, currency, count(*) AS rows, CAST(sum(price_paid) AS DECIMAL(22,2)) AS revenue
FROM purchases GROUP BY currency
UNION ALL
SELECT 'raw', currency, count(*), CAST(sum(price_paid) AS DECIMAL(22,2))
FROM purchases WHERE purchased_at IS NOT NULL GROUP BY currency
UNION ALL
SELECT 'mart', currency, count(*), CAST(sum(price_paid) AS DECIMAL(22,2)) FROM fact_purchases GROUP BY currency
