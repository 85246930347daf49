WITH $tables
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY user_id HAVING n >= 100
