WITH $tables,
$fixed_penalty,
$bias,
$four_effects
SELECT genres, g / (genre_n + 5) AS effect FROM genre_groups
