WITH j AS (SELECT g.*, d.name FROM games_cur g JOIN developers_cur d ON g.developer_id = d.id),
p AS (SELECT developer_id, list_sort(list(DISTINCT x)) AS platforms
      FROM (SELECT developer_id, unnest(platform) AS x FROM j) GROUP BY developer_id)
SELECT j.developer_id, j.name, count(DISTINCT j.id) AS games,
       count(DISTINCT CASE WHEN j.is_active = 1 THEN j.id END) AS active_games,
       min(j.price) AS min_price, max(j.price) AS max_price,
       coalesce(any_value(p.platforms), []::VARCHAR[]) AS platforms
FROM j LEFT JOIN p ON p.developer_id = j.developer_id
GROUP BY j.developer_id, j.name
