SELECT year_month, genre_name, minutes, month_minutes,
       CASE WHEN month_minutes <> 0 THEN minutes / month_minutes END AS share
FROM (SELECT year_month, genre_name, minutes,
             CAST(sum(minutes) OVER (PARTITION BY year_month) AS BIGINT) AS month_minutes
      FROM (SELECT year_month, genre_name, CAST(sum(duration_min) AS BIGINT) AS minutes
            FROM fact_sessions GROUP BY year_month, genre_name))
