-- The three marts after one full load, as common table expressions over the seven extracts.
-- Current version per id: latest load (one load here), then the table's own preference
-- (closed sessions and later ends; greatest updated_at for games), then any deterministic order.
WITH
users_cur AS (
  SELECT id, country FROM (
    SELECT lower(id) AS id, coalesce(country, '') AS country,
           row_number() OVER (PARTITION BY lower(id)
                              ORDER BY username, coalesce(country, ''), registered_at) AS rn
    FROM users) WHERE rn = 1),
genres_cur AS (
  SELECT id, name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY name, slug) AS rn FROM genres)
  WHERE rn = 1),
developers_cur AS (
  SELECT id, name FROM (
    SELECT lower(id) AS id, name,
           row_number() OVER (PARTITION BY lower(id) ORDER BY name, country, founded_at) AS rn
    FROM developers) WHERE rn = 1),
games_cur AS (
  SELECT id, title, developer_id, genre_id, price, platform, is_active FROM (
    SELECT lower(id) AS id, title, lower(developer_id) AS developer_id, genre_id, price,
           coalesce(platform, []::VARCHAR[]) AS platform, is_active::INT AS is_active,
           row_number() OVER (PARTITION BY lower(id)
                              ORDER BY updated_at DESC NULLS LAST, title, lower(developer_id),
                                       genre_id, price, coalesce(platform, []::VARCHAR[]),
                                       is_active::INT) AS rn
    FROM games) WHERE rn = 1),
game_attrs AS (
  SELECT g.id, g.title AS game_title, ge.name AS genre_name, d.name AS developer_name, g.platform
  FROM games_cur g LEFT JOIN genres_cur ge ON g.genre_id = ge.id
                   LEFT JOIN developers_cur d ON g.developer_id = d.id),
purchases_cur AS (
  SELECT * FROM (
    SELECT lower(id) AS id, lower(user_id) AS user_id, lower(game_id) AS game_id, price_paid,
           discount_pct, currency, purchased_at,
           row_number() OVER (PARTITION BY lower(id)
                              ORDER BY lower(user_id), lower(game_id), price_paid, discount_pct,
                                       currency, purchased_at) AS rn
    FROM purchases WHERE purchased_at IS NOT NULL) WHERE rn = 1),
reviews_cur AS (
  SELECT * FROM (
    SELECT lower(id) AS id, lower(user_id) AS user_id, lower(game_id) AS game_id, rating,
           is_positive::INT AS is_positive, created_at,
           row_number() OVER (PARTITION BY lower(id)
                              ORDER BY lower(user_id), lower(game_id), rating, is_positive::INT,
                                       created_at) AS rn
    FROM reviews WHERE created_at IS NOT NULL) WHERE rn = 1),
sessions_cur AS (
  SELECT * FROM (
    SELECT lower(id) AS id, lower(user_id) AS user_id, lower(game_id) AS game_id, started_at,
           ended_at,
           coalesce(CAST(round((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) AS INT), 0)
             AS duration_min,
           row_number() OVER (PARTITION BY lower(id)
                              ORDER BY ended_at DESC NULLS LAST, lower(user_id), lower(game_id),
                                       started_at) AS rn
    FROM game_sessions WHERE started_at IS NOT NULL) WHERE rn = 1),
fact_purchases AS (
  SELECT CAST(timezone('UTC', p.purchased_at) AS DATE) AS purchase_date,
         strftime(timezone('UTC', p.purchased_at), '%Y-%m') AS year_month,
         p.user_id, coalesce(u.country, '') AS user_country, p.game_id,
         coalesce(g.game_title, '') AS game_title, coalesce(g.genre_name, '') AS genre_name,
         coalesce(g.developer_name, '') AS developer_name,
         coalesce(g.platform, []::VARCHAR[]) AS platform,
         p.price_paid, p.discount_pct, p.currency
  FROM purchases_cur p LEFT JOIN users_cur u ON p.user_id = u.id
                       LEFT JOIN game_attrs g ON p.game_id = g.id),
fact_reviews AS (
  SELECT CAST(timezone('UTC', r.created_at) AS DATE) AS review_date, r.game_id,
         coalesce(g.game_title, '') AS game_title, coalesce(g.genre_name, '') AS genre_name,
         r.user_id, coalesce(u.country, '') AS user_country, r.rating, r.is_positive
  FROM reviews_cur r LEFT JOIN users_cur u ON r.user_id = u.id
                     LEFT JOIN game_attrs g ON r.game_id = g.id),
fact_sessions AS (
  SELECT CAST(timezone('UTC', s.started_at) AS DATE) AS session_date,
         strftime(timezone('UTC', s.started_at), '%Y-%m') AS year_month,
         s.user_id, coalesce(u.country, '') AS user_country, s.game_id,
         coalesce(g.game_title, '') AS game_title, coalesce(g.genre_name, '') AS genre_name,
         s.duration_min
  FROM sessions_cur s LEFT JOIN users_cur u ON s.user_id = u.id
                      LEFT JOIN game_attrs g ON s.game_id = g.id)
