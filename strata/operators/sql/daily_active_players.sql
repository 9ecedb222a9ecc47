SELECT session_date, count(DISTINCT user_id) AS players, count(*) AS sessions,
       CAST(sum(duration_min) AS BIGINT) AS minutes
FROM fact_sessions GROUP BY session_date
