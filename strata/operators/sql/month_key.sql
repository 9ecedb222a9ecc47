SELECT CAST(strftime(timezone('UTC', ts), '%Y%m') AS INT) AS month_key,
       strftime(timezone('UTC', ts), '%Y-%m') AS year_month, count(*) AS events
FROM (SELECT purchased_at AS ts FROM purchases UNION ALL SELECT created_at FROM reviews
      UNION ALL SELECT started_at FROM game_sessions)
WHERE ts IS NOT NULL GROUP BY 1, 2
