WITH d AS (SELECT DISTINCT user_id, session_date FROM fact_sessions WHERE user_id IS NOT NULL),
g AS (SELECT user_id, session_date,
             session_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY session_date) AS INT) AS grp
      FROM d),
r AS (SELECT user_id, grp, count(*) AS days, min(session_date) AS start FROM g GROUP BY user_id, grp),
b AS (SELECT user_id, days, start,
             row_number() OVER (PARTITION BY user_id ORDER BY days DESC, start) AS rn,
             sum(days) OVER (PARTITION BY user_id) AS active_days
      FROM r)
SELECT user_id, CAST(days AS INT) AS longest_days, start AS streak_start,
       CAST(active_days AS BIGINT) AS active_days
FROM b WHERE rn = 1
