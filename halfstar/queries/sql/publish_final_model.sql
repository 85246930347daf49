WITH $tables,
$grid,
$tuned_penalty,
$bias,
$four_effects,
model (kind, member, n, effect) AS (
    SELECT 'mean', NULL::VARCHAR, n_fitted, mu FROM overall
    UNION ALL SELECT 'item', item_id::VARCHAR, item_n, i FROM items
    UNION ALL SELECT 'user', user_id::VARCHAR, user_n, u FROM users
    UNION ALL SELECT 'genres', genres, genre_n, g FROM genre_groups
    UNION ALL SELECT 'year', year::VARCHAR, year_n, y FROM years
)
SELECT * FROM model, penalty
