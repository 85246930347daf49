WITH $tables,
$grid,
folds AS (SELECT number::INT AS fold FROM range(5) AS numbers (number)),
trials AS (SELECT *, ((user_id::HUGEINT + item_id) % 5 + 5) % 5 = fold AS held FROM train, folds),
means AS (SELECT fold, avg(rating) FILTER (NOT held) AS mu, count(*) FILTER (held) AS n_held FROM trials GROUP BY fold),
items AS (
    SELECT fold, lam, item_id, any_value(mu) + sum(rating - mu) / (count(*) + lam) AS level
    FROM trials JOIN means USING (fold), grid
    WHERE NOT held
    GROUP BY fold, lam, item_id
),
users AS (
    SELECT fold, lam, user_id, sum(rating - level) / (count(*) + lam) AS u
    FROM trials JOIN items USING (fold, item_id)
    WHERE NOT held
    GROUP BY fold, lam, user_id
),
scores AS (
    SELECT fold, lam, count(*) AS n, sqrt(avg((rating - level - u) ^ 2)) AS rmse
    FROM trials JOIN items USING (fold, item_id) JOIN users USING (fold, lam, user_id)
    WHERE held
    GROUP BY fold, lam
)
SELECT fold, lam, coalesce(n, 0) AS n_scored, coalesce(n_held, 0) - n_scored AS n_cold, rmse
FROM folds CROSS JOIN grid LEFT JOIN means USING (fold) LEFT JOIN scores USING (fold, lam)
