WITH $tables
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM train) AS share,
       (SELECT avg(rating) FROM train) AS mean_rating
FROM train
GROUP BY rating
