WITH $tables,
$grid,
$tuned_penalty,
points AS (SELECT a.lam AS item_lam, b.lam AS user_lam FROM grid AS a, grid AS b),
user_sums AS (
    SELECT lam, user_id, sum(rating - level) AS total, count(*) AS n
    FROM train JOIN grid_items USING (item_id)
    GROUP BY lam, user_id
),
surface AS (
    SELECT item_lam, user_lam, sqrt(avg((rating - level - total / (n + user_lam)) ^ 2)) AS rmse
    FROM test JOIN grid_items USING (item_id) JOIN user_sums USING (lam, user_id) JOIN points ON item_lam = lam
    GROUP BY item_lam, user_lam
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 13), item_lam, user_lam) = 1 AS is_best
FROM points LEFT JOIN surface USING (item_lam, user_lam)
