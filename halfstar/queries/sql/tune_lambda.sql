WITH $tables,
$grid,
$tuned_penalty
SELECT *, lam = (SELECT lam FROM penalty) AS is_best FROM curve
