SELECT user_id, timezone('UTC', f.purchased_at) AS first_at, f.game_id, f.price_paid, f.currency, purchases
FROM (SELECT user_id, min({'purchased_at': purchased_at, 'id': id, 'game_id': game_id,
                           'price_paid': price_paid, 'currency': currency}) AS f,
             count(DISTINCT id) AS purchases
      FROM purchases_cur WHERE user_id IS NOT NULL GROUP BY user_id)
