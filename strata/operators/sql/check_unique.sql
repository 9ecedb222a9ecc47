SELECT 'genres' AS table_name, 'unique:name' AS rule, name AS value, count(*) AS rows FROM genres WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'genres' AS table_name, 'unique:slug' AS rule, slug AS value, count(*) AS rows FROM genres WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'unique:username' AS rule, username AS value, count(*) AS rows FROM users WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'unique:email' AS rule, email AS value, count(*) AS rows FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
