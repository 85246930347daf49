WITH $lines
SELECT year, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating FROM facts GROUP BY year
UNION ALL SELECT NULL, count(*), NULL, NULL FROM parsed WHERE status != 'ok' HAVING count(*) > 0
