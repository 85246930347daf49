WITH $tables
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, stddev_samp(rating) AS sd_rating,
       count(*) >= 2 AND count(DISTINCT rating) = 1 AS one_note, min(ts) AS first_ts, max(ts) AS last_ts
FROM train
GROUP BY user_id
