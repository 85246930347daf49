WITH $tables,
choices (fitted_on) AS (VALUES ('train'), ('dev')),
fitted AS (SELECT * FROM stars JOIN choices ON source = 'train' OR (source = 'test' AND fitted_on = 'dev')),
means AS (
    SELECT fitted_on, avg(rating) AS mu, count(rating) AS n_fitted
    FROM choices LEFT JOIN fitted USING (fitted_on)
    GROUP BY fitted_on
),
items AS (
    SELECT fitted_on, item_id, sum(rating - mu) / (count(*) + 5) AS i
    FROM fitted JOIN means USING (fitted_on)
    GROUP BY fitted_on, item_id
),
users AS (
    SELECT fitted_on, user_id, sum(rating - mu - i) / (count(*) + 5) AS u
    FROM fitted JOIN means USING (fitted_on) JOIN items USING (fitted_on, item_id)
    GROUP BY fitted_on, user_id
)
SELECT fitted_on, n_fitted, count(rating) - count(i + u) AS n_cold,
       sqrt(avg((rating - mu - coalesce(i, 0) - coalesce(u, 0)) ^ 2)) AS rmse
FROM means
LEFT JOIN (SELECT * FROM stars WHERE source = 'validation') ON true
LEFT JOIN items USING (fitted_on, item_id)
LEFT JOIN users USING (fitted_on, user_id)
GROUP BY fitted_on, n_fitted
