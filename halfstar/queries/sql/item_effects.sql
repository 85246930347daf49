WITH $tables,
$fixed_penalty,
$bias
SELECT item_id, item_n AS n, i0 AS raw_effect, i AS shrunk_effect FROM items
