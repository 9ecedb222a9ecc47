WITH s AS (SELECT game_id, started_at, ended_at FROM sessions_cur
           WHERE game_id IS NOT NULL AND ended_at IS NOT NULL AND ended_at > started_at),
e AS (SELECT game_id, started_at AS ts, 1 AS d FROM s UNION ALL SELECT game_id, ended_at, -1 FROM s),
c AS (SELECT game_id, ts, sum(d) OVER (PARTITION BY game_id ORDER BY ts, d
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cov FROM e),
m AS (SELECT game_id, max(cov) AS peak FROM c GROUP BY game_id)
SELECT m.game_id, CAST(m.peak AS BIGINT) AS peak, timezone('UTC', min(c.ts)) AS peak_at
FROM m JOIN c ON c.game_id = m.game_id AND c.cov = m.peak
GROUP BY m.game_id, m.peak
