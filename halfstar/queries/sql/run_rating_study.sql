WITH $lines,
$warm_holdout,
$split,
$grid,
$tuned_penalty,
$bias,
$four_effects,
$ladder
SELECT *, round_even(rmse, 4) AS rmse_shown FROM leaderboard
