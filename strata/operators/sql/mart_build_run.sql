SELECT 'fact_purchases' AS mart, CAST(strftime(purchase_date, '%Y%m') AS INT) AS month, count(*) AS rows
FROM fact_purchases GROUP BY 2
UNION ALL
SELECT 'fact_reviews', CAST(strftime(review_date, '%Y%m') AS INT), count(*) FROM fact_reviews GROUP BY 2
UNION ALL
SELECT 'fact_sessions', CAST(strftime(session_date, '%Y%m') AS INT), count(*) FROM fact_sessions GROUP BY 2
