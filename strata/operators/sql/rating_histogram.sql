SELECT game_id, rating, count(*) AS reviews, count(*) FILTER (WHERE is_positive = 1) AS positive
FROM fact_reviews WHERE rating IS NOT NULL GROUP BY game_id, rating
