WITH s AS (SELECT user_id, id, started_at, ended_at FROM sessions_cur
           WHERE user_id IS NOT NULL AND ended_at IS NOT NULL AND ended_at > started_at)
SELECT a.user_id, a.id AS first_id, b.id AS second_id,
       (epoch_us(least(a.ended_at, b.ended_at)) - epoch_us(greatest(a.started_at, b.started_at)))
         / 1000000.0 AS overlap_seconds
FROM s a JOIN s b ON a.user_id = b.user_id AND a.id < b.id
 AND a.started_at < b.ended_at AND b.started_at < a.ended_at
