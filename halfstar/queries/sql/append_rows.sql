WITH $tables
SELECT user_id, item_id, rating, ts FROM stars WHERE source != 'validation'
