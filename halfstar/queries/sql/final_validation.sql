WITH $tables,
$grid,
$tuned_penalty,
$bias,
$four_effects
SELECT user_id, item_id, rating, ts, lam, mu + i + u + g + y AS prediction
FROM explained, penalty
WHERE source = 'validation' AND is_warm
