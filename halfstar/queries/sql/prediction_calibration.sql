WITH $tables,
$fixed_penalty,
$bias
SELECT floor(round(prediction, 9) * 2 + 0.5) / 2 AS level, count(*) AS n, avg(prediction) AS mean_prediction,
       avg(rating) AS mean_rating, sqrt(avg(e ^ 2)) AS rmse
FROM tested
GROUP BY level
