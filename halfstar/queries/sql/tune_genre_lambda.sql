WITH $tables,
$grid,
$tuned_penalty,
$bias,
$four_effects,
$ladder
SELECT genre_lam, lam, rmse FROM genre_curve, penalty
