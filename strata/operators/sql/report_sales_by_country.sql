SELECT user_country, currency, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       CAST(sum(price_paid) AS DECIMAL(22,2)) AS revenue
FROM fact_purchases GROUP BY user_country, currency
