WITH $tables,
$fixed_penalty,
$bias,
$feed,
errors AS (
    SELECT day, i + u IS NULL AS cold, rating - mu - coalesce(i, 0) - coalesce(u, 0) AS e
    FROM feed LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id), overall
    WHERE ts IS NOT NULL
)
SELECT day, count(*) AS n, count(*) FILTER (cold) AS n_cold, avg(e) AS mean_error, sqrt(avg(e ^ 2)) AS rmse
FROM errors
GROUP BY day
