WITH $tables,
$fixed_penalty,
$bias,
$similarities
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id)::INT AS rank,
       neighbor_id, n_common, similarity
FROM similarities
QUALIFY rank <= 10
