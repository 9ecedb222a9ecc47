SELECT hour AS window_start, hour + INTERVAL 1 HOUR AS window_end, currency, count(*) AS purchases,
       CAST(sum(price_paid) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT lower(id) AS id, date_trunc('hour', timezone('UTC', purchased_at)) AS hour,
                      currency, price_paid
      FROM purchases WHERE purchased_at IS NOT NULL)
GROUP BY hour, currency
