WITH $tables
SELECT user_id, item_id, rating, ts FROM test
WHERE user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train)
