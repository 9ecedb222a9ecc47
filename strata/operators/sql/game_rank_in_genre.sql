SELECT genre_name, game_id, game_title, ratings, mean_rating,
       CAST(dense_rank() OVER (PARTITION BY genre_name ORDER BY mean_rating DESC) AS INT) AS rank
FROM (SELECT genre_name, game_id, game_title, count(rating) AS ratings, avg(rating) AS mean_rating
      FROM fact_reviews WHERE genre_name <> '' AND rating IS NOT NULL
      GROUP BY genre_name, game_id, game_title)
WHERE ratings >= 5
