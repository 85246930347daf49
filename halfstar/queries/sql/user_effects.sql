WITH $tables,
$fixed_penalty,
$bias
SELECT user_id, user_n AS n, u0 AS raw_effect, u AS shrunk_effect FROM users
