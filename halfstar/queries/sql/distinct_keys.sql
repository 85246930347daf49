WITH $tables
SELECT DISTINCT user_id FROM train
