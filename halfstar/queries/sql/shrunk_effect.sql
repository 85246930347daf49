WITH $tables,
$fixed_penalty,
$bias
SELECT item_id, i AS effect FROM items
