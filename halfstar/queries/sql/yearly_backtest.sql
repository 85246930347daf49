WITH $tables,
earlier AS (
    SELECT later.year, user_id, item_id, rating
    FROM train JOIN (SELECT DISTINCT year FROM train) AS later ON train.year < later.year
),
means AS (SELECT year, avg(rating) AS mu, count(*) AS n_fitted FROM earlier GROUP BY year),
items AS (
    SELECT year, item_id, sum(rating - mu) / (count(*) + 5) AS i
    FROM earlier JOIN means USING (year)
    GROUP BY year, item_id
),
users AS (
    SELECT year, user_id, sum(rating - mu - i) / (count(*) + 5) AS u
    FROM earlier JOIN means USING (year) JOIN items USING (year, item_id)
    GROUP BY year, user_id
)
SELECT year, n_fitted, count(*) AS n_scored, count(i + u) AS n_warm,
       sqrt(avg((rating - mu - coalesce(i, 0) - coalesce(u, 0)) ^ 2)) AS rmse,
       sqrt(avg((rating - mu - i - u) ^ 2)) AS warm_rmse
FROM train JOIN means USING (year) LEFT JOIN items USING (year, item_id) LEFT JOIN users USING (year, user_id)
GROUP BY year, n_fitted
