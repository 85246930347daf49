WITH $tables,
$fixed_penalty,
$bias
SELECT user_id, item_id, rating, ts, prediction, e AS residual, e ^ 2 AS squared_error FROM tested
