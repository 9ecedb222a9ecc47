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
SELECT 'game_sessions' AS table_name, 'foreign_key:game_id' AS rule, lower(id) AS row_key, CAST(game_id AS VARCHAR) AS value FROM game_sessions WHERE game_id IS NOT NULL AND lower(CAST(game_id AS VARCHAR)) NOT IN (SELECT lower(CAST(id AS VARCHAR)) FROM games WHERE id IS NOT NULL))
