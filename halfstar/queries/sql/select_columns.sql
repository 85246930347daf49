WITH $tables
SELECT user_id, item_id, rating FROM train
