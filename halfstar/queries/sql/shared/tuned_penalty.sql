-- A separate fit at every penalty of the grid, and the one with the lowest test error.
grid_items AS (
    SELECT lam, item_id, any_value(mu) + sum(rating - mu) / (count(*) + lam) AS level
    FROM train, grid, (SELECT avg(rating) AS mu FROM train)
    GROUP BY lam, item_id
),
grid_users AS (
    SELECT lam, user_id, sum(rating - level) / (count(*) + lam) AS u
    FROM train JOIN grid_items USING (item_id)
    GROUP BY lam, user_id
),
curve AS (
    SELECT lam, count(rating) AS n_scored, sqrt(avg((rating - level - u) ^ 2)) AS rmse
    FROM grid LEFT JOIN (test JOIN grid_items USING (item_id) JOIN grid_users USING (lam, user_id)) USING (lam)
    GROUP BY lam
),
penalty AS (SELECT lam FROM curve ORDER BY round(rmse, 13), lam LIMIT 1)
