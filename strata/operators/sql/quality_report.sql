WITH check_not_null AS (
SELECT DISTINCT * FROM (
SELECT 'genres' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM genres WHERE id IS NULL
UNION ALL
SELECT 'genres' AS table_name, 'not_null:name' AS rule, CAST(id AS VARCHAR) AS row_key FROM genres WHERE name IS NULL
UNION ALL
SELECT 'genres' AS table_name, 'not_null:slug' AS rule, CAST(id AS VARCHAR) AS row_key FROM genres WHERE slug IS NULL
UNION ALL
SELECT 'developers' AS table_name, 'not_null:id' AS rule, lower(id) AS row_key FROM developers WHERE id IS NULL
UNION ALL
SELECT 'developers' AS table_name, 'not_null:name' AS rule, lower(id) AS row_key FROM developers WHERE name IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null:id' AS rule, lower(id) AS row_key FROM users WHERE id IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null:username' AS rule, lower(id) AS row_key FROM users WHERE username IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null:email' AS rule, lower(id) AS row_key FROM users WHERE email IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null:balance' AS rule, lower(id) AS row_key FROM users WHERE balance IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null:registered_at' AS rule, lower(id) AS row_key FROM users WHERE registered_at IS NULL
UNION ALL
SELECT 'games' AS table_name, 'not_null:id' AS rule, lower(id) AS row_key FROM games WHERE id IS NULL
UNION ALL
SELECT 'games' AS table_name, 'not_null:title' AS rule, lower(id) AS row_key FROM games WHERE title IS NULL
UNION ALL
SELECT 'games' AS table_name, 'not_null:developer_id' AS rule, lower(id) AS row_key FROM games WHERE developer_id IS NULL
UNION ALL
SELECT 'games' AS table_name, 'not_null:genre_id' AS rule, lower(id) AS row_key FROM games WHERE genre_id IS NULL
UNION ALL
SELECT 'games' AS table_name, 'not_null:price' AS rule, lower(id) AS row_key FROM games WHERE price IS NULL
UNION ALL
SELECT 'games' AS table_name, 'not_null:platform' AS rule, lower(id) AS row_key FROM games WHERE platform IS NULL
UNION ALL
SELECT 'games' AS table_name, 'not_null:is_active' AS rule, lower(id) AS row_key FROM games WHERE is_active IS NULL
UNION ALL
SELECT 'games' AS table_name, 'not_null:created_at' AS rule, lower(id) AS row_key FROM games WHERE created_at IS NULL
UNION ALL
SELECT 'games' AS table_name, 'not_null:updated_at' AS rule, lower(id) AS row_key FROM games WHERE updated_at IS NULL
UNION ALL
SELECT 'purchases' AS table_name, 'not_null:id' AS rule, lower(id) AS row_key FROM purchases WHERE id IS NULL
UNION ALL
SELECT 'purchases' AS table_name, 'not_null:user_id' AS rule, lower(id) AS row_key FROM purchases WHERE user_id IS NULL
UNION ALL
SELECT 'purchases' AS table_name, 'not_null:game_id' AS rule, lower(id) AS row_key FROM purchases WHERE game_id IS NULL
UNION ALL
SELECT 'purchases' AS table_name, 'not_null:price_paid' AS rule, lower(id) AS row_key FROM purchases WHERE price_paid IS NULL
UNION ALL
SELECT 'purchases' AS table_name, 'not_null:discount_pct' AS rule, lower(id) AS row_key FROM purchases WHERE discount_pct IS NULL
UNION ALL
SELECT 'purchases' AS table_name, 'not_null:currency' AS rule, lower(id) AS row_key FROM purchases WHERE currency IS NULL
UNION ALL
SELECT 'purchases' AS table_name, 'not_null:purchased_at' AS rule, lower(id) AS row_key FROM purchases WHERE purchased_at IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'not_null:id' AS rule, lower(id) AS row_key FROM reviews WHERE id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'not_null:user_id' AS rule, lower(id) AS row_key FROM reviews WHERE user_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'not_null:game_id' AS rule, lower(id) AS row_key FROM reviews WHERE game_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'not_null:rating' AS rule, lower(id) AS row_key FROM reviews WHERE rating IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'not_null:is_positive' AS rule, lower(id) AS row_key FROM reviews WHERE is_positive IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'not_null:created_at' AS rule, lower(id) AS row_key FROM reviews WHERE created_at IS NULL
UNION ALL
SELECT 'game_sessions' AS table_name, 'not_null:id' AS rule, lower(id) AS row_key FROM game_sessions WHERE id IS NULL
UNION ALL
SELECT 'game_sessions' AS table_name, 'not_null:user_id' AS rule, lower(id) AS row_key FROM game_sessions WHERE user_id IS NULL
UNION ALL
SELECT 'game_sessions' AS table_name, 'not_null:game_id' AS rule, lower(id) AS row_key FROM game_sessions WHERE game_id IS NULL
UNION ALL
SELECT 'game_sessions' AS table_name, 'not_null:started_at' AS rule, lower(id) AS row_key FROM game_sessions WHERE started_at IS NULL)),
check_primary_key AS (
SELECT 'genres' AS table_name, 'primary_key' AS rule, CAST(id AS VARCHAR) AS row_key, count(*) AS rows FROM genres GROUP BY 3 HAVING count(*) > 1 OR CAST(id AS VARCHAR) IS NULL
UNION ALL
SELECT 'developers' AS table_name, 'primary_key' AS rule, lower(id) AS row_key, count(*) AS rows FROM developers GROUP BY 3 HAVING count(*) > 1 OR lower(id) IS NULL
UNION ALL
SELECT 'users' AS table_name, 'primary_key' AS rule, lower(id) AS row_key, count(*) AS rows FROM users GROUP BY 3 HAVING count(*) > 1 OR lower(id) IS NULL
UNION ALL
SELECT 'games' AS table_name, 'primary_key' AS rule, lower(id) AS row_key, count(*) AS rows FROM games GROUP BY 3 HAVING count(*) > 1 OR lower(id) IS NULL
UNION ALL
SELECT 'purchases' AS table_name, 'primary_key' AS rule, lower(id) AS row_key, count(*) AS rows FROM purchases GROUP BY 3 HAVING count(*) > 1 OR lower(id) IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'primary_key' AS rule, lower(id) AS row_key, count(*) AS rows FROM reviews GROUP BY 3 HAVING count(*) > 1 OR lower(id) IS NULL
UNION ALL
SELECT 'game_sessions' AS table_name, 'primary_key' AS rule, lower(id) AS row_key, count(*) AS rows FROM game_sessions GROUP BY 3 HAVING count(*) > 1 OR lower(id) IS NULL),
check_unique AS (
SELECT 'genres' AS table_name, 'unique:name' AS rule, name AS value, count(*) AS rows FROM genres WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'genres' AS table_name, 'unique:slug' AS rule, slug AS value, count(*) AS rows FROM genres WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'unique:username' AS rule, username AS value, count(*) AS rows FROM users WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'unique:email' AS rule, email AS value, count(*) AS rows FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1),
check_unique_pair AS (
SELECT 'purchases' AS table_name, 'unique:user_id,game_id' AS rule, lower(user_id) AS user_id, lower(game_id) AS game_id, count(DISTINCT lower(id)) AS ids FROM purchases WHERE user_id IS NOT NULL AND game_id IS NOT NULL GROUP BY 3, 4 HAVING count(DISTINCT lower(id)) > 1
UNION ALL
SELECT 'reviews' AS table_name, 'unique:user_id,game_id' AS rule, lower(user_id) AS user_id, lower(game_id) AS game_id, count(DISTINCT lower(id)) AS ids FROM reviews WHERE user_id IS NOT NULL AND game_id IS NOT NULL GROUP BY 3, 4 HAVING count(DISTINCT lower(id)) > 1),
check_foreign_key AS (
SELECT DISTINCT * FROM (
SELECT 'games' AS table_name, 'foreign_key:developer_id' AS rule, lower(id) AS row_key, CAST(developer_id AS VARCHAR) AS value FROM games WHERE developer_id IS NOT NULL AND lower(CAST(developer_id AS VARCHAR)) NOT IN (SELECT lower(CAST(id AS VARCHAR)) FROM developers WHERE id IS NOT NULL)
UNION ALL
SELECT 'games' AS table_name, 'foreign_key:genre_id' AS rule, lower(id) AS row_key, CAST(genre_id AS VARCHAR) AS value FROM games WHERE genre_id IS NOT NULL AND lower(CAST(genre_id AS VARCHAR)) NOT IN (SELECT lower(CAST(id AS VARCHAR)) FROM genres WHERE id IS NOT NULL)
UNION ALL
SELECT 'purchases' AS table_name, 'foreign_key:user_id' AS rule, lower(id) AS row_key, CAST(user_id AS VARCHAR) AS value FROM purchases WHERE user_id IS NOT NULL AND lower(CAST(user_id AS VARCHAR)) NOT IN (SELECT lower(CAST(id AS VARCHAR)) FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'purchases' AS table_name, 'foreign_key:game_id' AS rule, lower(id) AS row_key, CAST(game_id AS VARCHAR) AS value FROM purchases WHERE game_id IS NOT NULL AND lower(CAST(game_id AS VARCHAR)) NOT IN (SELECT lower(CAST(id AS VARCHAR)) FROM games WHERE id IS NOT NULL)
UNION ALL
SELECT 'reviews' AS table_name, 'foreign_key:user_id' AS rule, lower(id) AS row_key, CAST(user_id AS VARCHAR) AS value FROM reviews WHERE user_id IS NOT NULL AND lower(CAST(user_id AS VARCHAR)) NOT IN (SELECT lower(CAST(id AS VARCHAR)) FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'reviews' AS table_name, 'foreign_key:game_id' AS rule, lower(id) AS row_key, CAST(game_id AS VARCHAR) AS value FROM reviews WHERE game_id IS NOT NULL AND lower(CAST(game_id AS VARCHAR)) NOT IN (SELECT lower(CAST(id AS VARCHAR)) FROM games WHERE id IS NOT NULL)
UNION ALL
SELECT 'game_sessions' AS table_name, 'foreign_key:user_id' AS rule, lower(id) AS row_key, CAST(user_id AS VARCHAR) AS value FROM game_sessions WHERE user_id IS NOT NULL AND lower(CAST(user_id AS VARCHAR)) NOT IN (SELECT lower(CAST(id AS VARCHAR)) FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'game_sessions' AS table_name, 'foreign_key:game_id' AS rule, lower(id) AS row_key, CAST(game_id AS VARCHAR) AS value FROM game_sessions WHERE game_id IS NOT NULL AND lower(CAST(game_id AS VARCHAR)) NOT IN (SELECT lower(CAST(id AS VARCHAR)) FROM games WHERE id IS NOT NULL))),
check_range AS (
SELECT DISTINCT * FROM (
SELECT 'purchases' AS table_name, 'range:discount_pct' AS rule, lower(id) AS row_key, CAST(discount_pct AS INT) AS value FROM purchases WHERE discount_pct NOT BETWEEN 0 AND 100
UNION ALL
SELECT 'reviews', 'range:rating', lower(id), CAST(rating AS INT) FROM reviews WHERE rating NOT BETWEEN 1 AND 10)),
check_time_order AS (
SELECT DISTINCT 'game_sessions' AS table_name, 'ended_after_started' AS rule, lower(id) AS row_key, started_at, ended_at
FROM game_sessions WHERE ended_at <= started_at),
check_type_bounds AS (
SELECT DISTINCT * FROM (
SELECT 'developers' AS table_name, 'type:country' AS rule, lower(id) AS row_key, CAST(country AS VARCHAR) AS value FROM developers WHERE length(country) > 2
UNION ALL
SELECT 'users' AS table_name, 'type:country' AS rule, lower(id) AS row_key, CAST(country AS VARCHAR) AS value FROM users WHERE length(country) > 2
UNION ALL
SELECT 'purchases' AS table_name, 'type:currency' AS rule, lower(id) AS row_key, CAST(currency AS VARCHAR) AS value FROM purchases WHERE length(currency) > 3
UNION ALL
SELECT 'games', 'type:price', lower(id), CAST(price AS VARCHAR) FROM games WHERE abs(price) > 999999.99
UNION ALL
SELECT 'purchases', 'type:price_paid', lower(id), CAST(price_paid AS VARCHAR) FROM purchases WHERE abs(price_paid) > 999999.99
UNION ALL
SELECT 'users', 'type:balance', lower(id), CAST(balance AS VARCHAR) FROM users WHERE abs(balance) > 99999999.99
UNION ALL
SELECT 'developers', 'type:id', lower(id), id FROM developers WHERE id IS NOT NULL AND NOT regexp_full_match(id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'users', 'type:id', lower(id), id FROM users WHERE id IS NOT NULL AND NOT regexp_full_match(id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'games', 'type:id', lower(id), id FROM games WHERE id IS NOT NULL AND NOT regexp_full_match(id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'games', 'type:developer_id', lower(id), developer_id FROM games WHERE developer_id IS NOT NULL AND NOT regexp_full_match(developer_id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'purchases', 'type:id', lower(id), id FROM purchases WHERE id IS NOT NULL AND NOT regexp_full_match(id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'purchases', 'type:user_id', lower(id), user_id FROM purchases WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'purchases', 'type:game_id', lower(id), game_id FROM purchases WHERE game_id IS NOT NULL AND NOT regexp_full_match(game_id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'reviews', 'type:id', lower(id), id FROM reviews WHERE id IS NOT NULL AND NOT regexp_full_match(id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'reviews', 'type:user_id', lower(id), user_id FROM reviews WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'reviews', 'type:game_id', lower(id), game_id FROM reviews WHERE game_id IS NOT NULL AND NOT regexp_full_match(game_id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'game_sessions', 'type:id', lower(id), id FROM game_sessions WHERE id IS NOT NULL AND NOT regexp_full_match(id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'game_sessions', 'type:user_id', lower(id), user_id FROM game_sessions WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
UNION ALL
SELECT 'game_sessions', 'type:game_id', lower(id), game_id FROM game_sessions WHERE game_id IS NOT NULL AND NOT regexp_full_match(game_id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$'))),
v AS (
SELECT table_name, rule, count(*) AS violations FROM check_not_null GROUP BY 1, 2
UNION ALL
SELECT table_name, rule, count(*) AS violations FROM check_primary_key GROUP BY 1, 2
UNION ALL
SELECT table_name, rule, count(*) AS violations FROM check_unique GROUP BY 1, 2
UNION ALL
SELECT table_name, rule, count(*) AS violations FROM check_unique_pair GROUP BY 1, 2
UNION ALL
SELECT table_name, rule, count(*) AS violations FROM check_foreign_key GROUP BY 1, 2
UNION ALL
SELECT table_name, rule, count(*) AS violations FROM check_range GROUP BY 1, 2
UNION ALL
SELECT table_name, rule, count(*) AS violations FROM check_time_order GROUP BY 1, 2
UNION ALL
SELECT table_name, rule, count(*) AS violations FROM check_type_bounds GROUP BY 1, 2),
n AS (
SELECT 'genres' AS table_name, count(*) AS table_rows FROM genres
UNION ALL
SELECT 'developers' AS table_name, count(*) AS table_rows FROM developers
UNION ALL
SELECT 'users' AS table_name, count(*) AS table_rows FROM users
UNION ALL
SELECT 'games' AS table_name, count(*) AS table_rows FROM games
UNION ALL
SELECT 'purchases' AS table_name, count(*) AS table_rows FROM purchases
UNION ALL
SELECT 'reviews' AS table_name, count(*) AS table_rows FROM reviews
UNION ALL
SELECT 'game_sessions' AS table_name, count(*) AS table_rows FROM game_sessions)
SELECT v.table_name, v.rule, v.violations, n.table_rows FROM v JOIN n USING (table_name)
