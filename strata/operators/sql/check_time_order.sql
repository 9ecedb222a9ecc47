SELECT DISTINCT 'game_sessions' AS table_name, 'ended_after_started' AS rule, lower(id) AS row_key, timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at
FROM game_sessions WHERE ended_at <= started_at
