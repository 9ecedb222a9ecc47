SELECT currency, year_month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY currency ORDER BY year_month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
         AS running_revenue
FROM (SELECT currency, year_month, CAST(sum(price_paid) AS DECIMAL(22,2)) AS revenue
      FROM fact_purchases GROUP BY currency, year_month)
