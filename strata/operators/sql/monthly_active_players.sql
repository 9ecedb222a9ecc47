SELECT year_month, CAST(sum(p) AS BIGINT) AS players, CAST(sum(b) AS BIGINT) AS buyers,
       CAST(sum(p * b) AS BIGINT) AS paying_players
FROM (SELECT year_month, user_id, max(p) AS p, max(b) AS b FROM (
        SELECT year_month, user_id, 1 AS p, 0 AS b FROM fact_sessions WHERE user_id IS NOT NULL
        UNION ALL
        SELECT year_month, user_id, 0 AS p, 1 AS b FROM fact_purchases WHERE user_id IS NOT NULL)
      GROUP BY year_month, user_id)
GROUP BY year_month
UNION ALL
SELECT m.year_month, 0, 0, 0 FROM (SELECT year_month FROM fact_sessions UNION SELECT year_month FROM fact_purchases) m
WHERE m.year_month NOT IN (SELECT year_month FROM fact_sessions WHERE user_id IS NOT NULL
                           UNION SELECT year_month FROM fact_purchases WHERE user_id IS NOT NULL)
