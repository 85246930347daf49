WITH $lines,
$warm_holdout,
$split,
per_user AS (SELECT count(*) AS n, avg(rating) AS mean FROM train GROUP BY user_id),
per_item AS (SELECT count(*) AS n FROM train GROUP BY item_id)
SELECT count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT genres FROM train)) AS n_genres,
       avg(rating) AS mean_rating,
       (SELECT avg(mean) FROM per_user) AS mean_of_user_means,
       (SELECT median(n) FROM per_user) AS median_user_ratings,
       (SELECT median(n) FROM per_item) AS median_item_ratings,
       count(DISTINCT (user_id, item_id)) / nullif(n_users * n_items, 0) AS density
FROM train
