SELECT year_month, genre_name, user_country, currency,
       CAST(4 * grouping(year_month) + 2 * grouping(genre_name) + grouping(user_country) AS INT) AS level,
       count(*) AS purchases, CAST(sum(price_paid) AS DECIMAL(22,2)) AS revenue
FROM fact_purchases
GROUP BY currency, CUBE (year_month, genre_name, user_country)
