SELECT year_month, currency, CAST(rank AS INT) AS rank, game_id, game_title, revenue, purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month, currency
                               ORDER BY revenue DESC NULLS LAST, game_id) AS rank
  FROM (SELECT year_month, currency, game_id, game_title,
               CAST(sum(price_paid) AS DECIMAL(22,2)) AS revenue, count(*) AS purchases
        FROM fact_purchases WHERE game_id IS NOT NULL
        GROUP BY year_month, currency, game_id, game_title))
WHERE rank <= 10
