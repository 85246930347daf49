WITH $tables,
$fixed_penalty,
$bias,
placed AS (
    SELECT user_id, gain,
           row_number() OVER (PARTITION BY user_id ORDER BY round(i, 9) DESC, item_id) AS shown_at,
           row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS best_at
    FROM (SELECT user_id, item_id, any_value(i) AS i, avg(rating) AS gain FROM tested GROUP BY user_id, item_id)
)
SELECT user_id, count(*) AS n_items, sum(gain / log2(shown_at + 1)) FILTER (shown_at <= 10) AS dcg,
       dcg / sum(gain / log2(best_at + 1)) FILTER (best_at <= 10) AS ndcg
FROM placed
GROUP BY user_id
HAVING count(*) >= 2
