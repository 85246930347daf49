WITH $tables,
$sampled_users
SELECT user_id, item_id, rating, ts FROM histories
