WITH $tables
SELECT count(*) AS n, avg(rating) AS mean_rating FROM train
