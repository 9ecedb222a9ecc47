WITH um AS (
  SELECT DISTINCT user_id, year_month,
         CAST(substr(year_month, 1, 4) AS INT) * 12 + CAST(substr(year_month, 6, 2) AS INT) AS m
  FROM fact_sessions WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(m) AS cm, min(year_month) AS cohort_month FROM um GROUP BY user_id),
a AS (SELECT c.cohort_month, CAST(um.m - c.cm AS INT) AS month_offset, count(*) AS active
      FROM um JOIN c USING (user_id) GROUP BY 1, 2)
SELECT a.cohort_month, a.month_offset, s.active AS cohort_size, a.active,
       a.active / s.active AS retention
FROM a JOIN a AS s ON s.cohort_month = a.cohort_month AND s.month_offset = 0
