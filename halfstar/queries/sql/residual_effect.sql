WITH $tables,
$fixed_penalty,
$bias
SELECT user_id, u0 AS effect FROM users
