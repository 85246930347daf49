WITH $tables,
$grid,
$fixed_penalty,
$bias,
$four_effects,
$ladder
SELECT source AS holdout, method, scores.rmse
FROM (VALUES ('test'), ('validation')) AS holdouts (source)
CROSS JOIN (SELECT method FROM leaderboard WHERE step <= 4)
LEFT JOIN scores USING (source, method)
