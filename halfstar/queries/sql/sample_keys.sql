WITH $tables,
$sampled_users
SELECT * FROM sampled_users
