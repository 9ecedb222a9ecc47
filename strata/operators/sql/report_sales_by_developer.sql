SELECT developer_name, currency, count(*) AS purchases, CAST(sum(price_paid) AS DECIMAL(22,2)) AS revenue
FROM fact_purchases GROUP BY developer_name, currency
