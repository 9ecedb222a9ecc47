SELECT lower(id) AS id, timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at,
       CAST(round((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) AS INT) AS minutes
FROM game_sessions
