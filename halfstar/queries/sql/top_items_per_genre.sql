WITH $tables,
$fixed_penalty,
$bias,
$tags
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(mu + i, 9) DESC, item_id)::INT AS rank,
       item_id, title, item_n AS n, mu + i AS score
FROM items JOIN tags USING (item_id) JOIN movies USING (item_id), overall
QUALIFY rank <= 10
