SELECT r.id AS review_id, r.user_id, r.game_id, timezone('UTC', b.purchased_at) AS purchased_at, timezone('UTC', r.created_at) AS created_at,
       (epoch_us(r.created_at) - epoch_us(b.purchased_at)) / 1000000.0 / 86400.0 AS lag_days
FROM reviews_cur r
JOIN (SELECT user_id, game_id, min(purchased_at) AS purchased_at FROM purchases_cur
      WHERE user_id IS NOT NULL AND game_id IS NOT NULL GROUP BY user_id, game_id) b
  ON r.user_id = b.user_id AND r.game_id = b.game_id
