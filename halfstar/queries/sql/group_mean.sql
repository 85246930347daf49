WITH $tables
SELECT user_id, avg(rating) AS mean_rating FROM train GROUP BY user_id
