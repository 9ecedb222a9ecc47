SELECT user_country, year_month, count(*) AS sessions, count(DISTINCT user_id) AS players,
       CAST(sum(duration_min) AS BIGINT) AS minutes, sum(duration_min) / count(*) AS avg_minutes
FROM fact_sessions GROUP BY user_country, year_month
