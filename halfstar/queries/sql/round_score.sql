WITH $tables,
$grid,
$fixed_penalty,
$bias,
$four_effects,
$ladder
SELECT *, round_even(rmse, 4) AS rmse_shown FROM leaderboard WHERE step <= 4
