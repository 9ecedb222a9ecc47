SELECT platform, count(DISTINCT id) AS games,
       count(DISTINCT CASE WHEN is_active = 1 THEN id END) AS active,
       count(DISTINCT CASE WHEN n = 1 THEN id END) AS exclusive
FROM (SELECT id, is_active, len(list_distinct(platform)) AS n, unnest(list_distinct(platform)) AS platform
      FROM games_cur)
GROUP BY platform
