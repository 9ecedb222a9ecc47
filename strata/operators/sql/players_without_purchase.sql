SELECT user_id, count(DISTINCT id) AS sessions, CAST(sum(duration_min) AS BIGINT) AS minutes
FROM sessions_cur
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM purchases_cur WHERE user_id IS NOT NULL)
GROUP BY user_id
