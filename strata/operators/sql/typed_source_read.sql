SELECT 'genres' AS table_name, count(*) AS rows, ['id', 'name', 'slug'] AS columns FROM genres
UNION ALL
SELECT 'developers' AS table_name, count(*) AS rows, ['id', 'name', 'country', 'founded_at'] AS columns FROM developers
UNION ALL
SELECT 'users' AS table_name, count(*) AS rows, ['id', 'username', 'email', 'country', 'balance', 'registered_at'] AS columns FROM users
UNION ALL
SELECT 'games' AS table_name, count(*) AS rows, ['id', 'title', 'developer_id', 'genre_id', 'price', 'release_date', 'platform', 'is_active', 'created_at', 'updated_at'] AS columns FROM games
UNION ALL
SELECT 'purchases' AS table_name, count(*) AS rows, ['id', 'user_id', 'game_id', 'price_paid', 'discount_pct', 'currency', 'purchased_at'] AS columns FROM purchases
UNION ALL
SELECT 'reviews' AS table_name, count(*) AS rows, ['id', 'user_id', 'game_id', 'rating', 'body', 'is_positive', 'created_at'] AS columns FROM reviews
UNION ALL
SELECT 'game_sessions' AS table_name, count(*) AS rows, ['id', 'user_id', 'game_id', 'started_at', 'ended_at'] AS columns FROM game_sessions
