WITH $tables,
$fixed_penalty,
$bias,
$four_effects
SELECT genres, genre_n AS n, g AS effect, g / (n + 5) AS damped_effect, g * n / (n + 5) AS shrunk_effect
FROM genre_groups
