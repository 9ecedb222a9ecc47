WITH v AS (SELECT DISTINCT lower(id) AS game_id, title, developer_id, genre_id, price, release_date, platform,
                          is_active, created_at, updated_at FROM games)
SELECT game_id,
       CAST(row_number() OVER w AS INT) AS version,
       timezone('UTC', updated_at) AS valid_from,
       timezone('UTC', lead(updated_at) OVER w) AS valid_to,
       lead(1) OVER w IS NULL AS is_current,
       title, price, is_active, platform
FROM v WINDOW w AS (PARTITION BY game_id ORDER BY updated_at NULLS FIRST, title, price, is_active, platform,
                                                 developer_id, genre_id, release_date, created_at)
