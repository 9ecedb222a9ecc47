SELECT platform, currency, count(*) AS purchases, CAST(sum(price_paid) AS DECIMAL(22,2)) AS revenue
FROM (SELECT unnest(list_distinct(platform)) AS platform, currency, price_paid FROM fact_purchases)
GROUP BY platform, currency
