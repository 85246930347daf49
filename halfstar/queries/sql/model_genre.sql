WITH $tables,
$grid,
$tuned_penalty,
$bias,
$four_effects,
$ladder
SELECT method, rmse FROM leaderboard WHERE method = 'RM+U+G'
