SELECT 'purchases' AS table_name, 'unique:user_id,game_id' AS rule, lower(user_id) AS user_id, lower(game_id) AS game_id, count(DISTINCT lower(id)) AS ids FROM purchases WHERE user_id IS NOT NULL AND game_id IS NOT NULL GROUP BY 3, 4 HAVING count(DISTINCT lower(id)) > 1
UNION ALL
SELECT 'reviews' AS table_name, 'unique:user_id,game_id' AS rule, lower(user_id) AS user_id, lower(game_id) AS game_id, count(DISTINCT lower(id)) AS ids FROM reviews WHERE user_id IS NOT NULL AND game_id IS NOT NULL GROUP BY 3, 4 HAVING count(DISTINCT lower(id)) > 1
