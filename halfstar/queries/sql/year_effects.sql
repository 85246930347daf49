WITH $tables,
$fixed_penalty,
$bias,
$four_effects
SELECT year, year_n AS n, year_mean AS mean_rating, y AS effect FROM years
