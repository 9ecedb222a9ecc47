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
SELECT 'game_sessions', 'type:game_id', lower(id), game_id FROM game_sessions WHERE game_id IS NOT NULL AND NOT regexp_full_match(game_id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$'))
