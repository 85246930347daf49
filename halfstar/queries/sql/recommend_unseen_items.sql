WITH $tables,
$fixed_penalty,
$bias,
chart AS (SELECT *, row_number() OVER (ORDER BY round(i, 9) DESC, item_id) AS place FROM items)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank, item_id, mu + i + u AS prediction
FROM users JOIN chart ON place <= user_n + 10 ANTI JOIN train USING (user_id, item_id), overall
QUALIFY rank <= 10
