WITH d AS (SELECT lower(id) AS k FROM purchases GROUP BY 1 HAVING count(*) > 1),
q AS (SELECT lower(user_id) AS u, lower(game_id) AS g FROM purchases
      WHERE user_id IS NOT NULL AND game_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT lower(id)) > 1),
r AS (SELECT lower(p.id) AS id,
             list_sort(list_filter([CASE WHEN p.id IS NULL THEN 'not_null:id' END, CASE WHEN p.user_id IS NULL THEN 'not_null:user_id' END, CASE WHEN p.game_id IS NULL THEN 'not_null:game_id' END, CASE WHEN p.price_paid IS NULL THEN 'not_null:price_paid' END, CASE WHEN p.discount_pct IS NULL THEN 'not_null:discount_pct' END, CASE WHEN p.currency IS NULL THEN 'not_null:currency' END, CASE WHEN p.purchased_at IS NULL THEN 'not_null:purchased_at' END, CASE WHEN p.discount_pct NOT BETWEEN 0 AND 100 THEN 'range:discount_pct' END, CASE WHEN length(p.currency) > 3 THEN 'type:currency' END, CASE WHEN abs(p.price_paid) > 999999.99 THEN 'type:price_paid' END, CASE WHEN p.id IS NOT NULL AND NOT regexp_full_match(p.id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') THEN 'type:id' END, CASE WHEN p.user_id IS NOT NULL AND NOT regexp_full_match(p.user_id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') THEN 'type:user_id' END, CASE WHEN p.game_id IS NOT NULL AND NOT regexp_full_match(p.game_id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') THEN 'type:game_id' END, CASE WHEN d.k IS NOT NULL OR p.id IS NULL THEN 'primary_key' END, CASE WHEN q.u IS NOT NULL THEN 'unique:user_id,game_id' END, CASE WHEN p.user_id IS NOT NULL AND lower(p.user_id) NOT IN (SELECT lower(id) FROM users WHERE id IS NOT NULL) THEN 'foreign_key:user_id' END, CASE WHEN p.game_id IS NOT NULL AND lower(p.game_id) NOT IN (SELECT lower(id) FROM games WHERE id IS NOT NULL) THEN 'foreign_key:game_id' END], lambda x: x IS NOT NULL)) AS reasons
      FROM purchases p LEFT JOIN d ON lower(p.id) = d.k
                       LEFT JOIN q ON lower(p.user_id) = q.u AND lower(p.game_id) = q.g)
SELECT id, len(reasons) = 0 AS passed, reasons FROM r
