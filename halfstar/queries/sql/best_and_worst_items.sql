WITH $tables,
$fixed_penalty,
$bias
SELECT lam, side, row_number() OVER (PARTITION BY lam, side ORDER BY sign * round(effect, 9), item_id)::INT AS rank,
       item_id, title, item_n AS n, effect
FROM (SELECT item_id, item_n, unnest([0, 5])::DOUBLE AS lam, unnest([i0, i]) AS effect FROM items)
LEFT JOIN movies USING (item_id), (VALUES ('best', -1), ('worst', 1)) AS sides (side, sign)
QUALIFY rank <= 10
