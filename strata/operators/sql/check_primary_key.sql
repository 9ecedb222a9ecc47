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
SELECT 'game_sessions' AS table_name, 'primary_key' AS rule, lower(id) AS row_key, count(*) AS rows FROM game_sessions GROUP BY 3 HAVING count(*) > 1 OR lower(id) IS NULL
