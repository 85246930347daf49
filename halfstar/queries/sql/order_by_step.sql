WITH $tables,
$grid,
$fixed_penalty,
$bias,
$four_effects,
$ladder
SELECT * FROM leaderboard WHERE step <= 4 ORDER BY step
