WITH $tables,
$grid,
$tuned_penalty
SELECT lam, rmse FROM curve JOIN penalty USING (lam)
