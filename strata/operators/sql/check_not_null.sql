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
SELECT 'game_sessions' AS table_name, 'not_null:started_at' AS rule, lower(id) AS row_key FROM game_sessions WHERE started_at IS NULL)
