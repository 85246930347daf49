WITH $tables
SELECT user_id, item_id, rating, ts, rating - avg(rating) OVER () AS centered FROM train
