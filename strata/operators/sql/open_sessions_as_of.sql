SELECT game_id, count(*) AS running, count(*) FILTER (WHERE ended_at IS NULL) AS still_open
FROM sessions_cur
WHERE game_id IS NOT NULL AND started_at <= TIMESTAMPTZ '2025-12-31 20:00:00+00'
  AND NOT (ended_at IS NOT NULL AND ended_at <= started_at)
  AND (ended_at IS NULL OR ended_at > TIMESTAMPTZ '2025-12-31 20:00:00+00')
GROUP BY game_id
