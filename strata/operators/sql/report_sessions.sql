SELECT game_id, game_title, genre_name, count(*) AS sessions, count(DISTINCT user_id) AS players,
       CAST(sum(duration_min) AS BIGINT) AS minutes
FROM fact_sessions GROUP BY game_id, game_title, genre_name
