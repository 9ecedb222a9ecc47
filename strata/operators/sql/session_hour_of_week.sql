SELECT CAST(isodow(timezone('UTC', started_at)) AS INT) AS weekday,
       CAST(hour(timezone('UTC', started_at)) AS INT) AS hour,
       count(*) AS sessions, CAST(sum(duration_min) AS BIGINT) AS minutes
FROM sessions_cur GROUP BY 1, 2
