WITH $tables,
$fixed_penalty,
$bias
SELECT row_number() OVER (ORDER BY round(abs(e), 9) DESC, user_id, item_id, rating)::INT AS rank,
       user_id, item_id, title, rating, prediction, user_n, item_n
FROM tested LEFT JOIN movies USING (item_id)
QUALIFY rank <= 100
