SELECT g.id AS game_id, g.title, count(DISTINCT p.id) AS purchases, timezone('UTC', max(p.purchased_at)) AS last_purchase_at
FROM games_cur g JOIN purchases_cur p ON p.game_id = g.id
WHERE g.is_active = 0
GROUP BY g.id, g.title
