WITH $tables,
$fixed_penalty,
$bias,
$four_effects
SELECT user_id, item_id, rating, ts, i AS item_effect, u AS user_effect, g AS genre_effect, y AS year_effect
FROM explained
WHERE source = 'test'
