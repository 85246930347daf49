WITH $tables,
$grid,
$tuned_penalty,
$bias,
$four_effects,
$ladder
SELECT * FROM leaderboard
