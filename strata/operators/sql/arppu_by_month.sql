SELECT year_month, currency, CAST(sum(price_paid) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT user_id) AS payers,
       CASE WHEN count(DISTINCT user_id) > 0
            THEN CAST(sum(price_paid) AS DOUBLE) / count(DISTINCT user_id) END AS arppu
FROM fact_purchases GROUP BY year_month, currency
