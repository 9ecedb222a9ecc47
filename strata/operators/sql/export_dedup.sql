SELECT DISTINCT lower(id) AS id, lower(user_id) AS user_id, lower(game_id) AS game_id, timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at FROM game_sessions
