WITH $tables
SELECT count(*) AS n_users, avg(mean) AS mean_of_means FROM (SELECT avg(rating) AS mean FROM train GROUP BY user_id)
