SELECT band, currency, count(*) AS purchases, CAST(sum(price_paid) AS DECIMAL(22,2)) AS revenue
FROM (SELECT CASE WHEN discount_pct IS NULL THEN 'unknown'
                  WHEN discount_pct < 0 OR discount_pct > 100 THEN 'invalid'
                  WHEN discount_pct = 0 THEN 'none'
                  WHEN discount_pct = 100 THEN 'free'
                  WHEN discount_pct < 25 THEN '1-24'
                  WHEN discount_pct < 50 THEN '25-49'
                  WHEN discount_pct < 75 THEN '50-74'
                  ELSE '75-99' END AS band, currency, price_paid
      FROM fact_purchases)
GROUP BY band, currency
