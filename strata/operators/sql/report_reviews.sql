SELECT game_id, game_title, count(*) AS reviews, avg(rating) AS mean_rating,
       CASE WHEN count(is_positive) > 0
            THEN count(*) FILTER (WHERE is_positive = 1) / count(is_positive) END AS positive_share
FROM fact_reviews GROUP BY game_id, game_title
