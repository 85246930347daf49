WITH $tables,
$fixed_penalty,
$bias,
$feed,
grown AS (
    SELECT *, avg(rating) OVER () AS mu
    FROM (SELECT user_id, item_id, rating FROM train UNION ALL SELECT user_id, item_id, rating FROM feed)
),
new_items AS (SELECT item_id, count(*) AS n, sum(rating - mu) / (count(*) + 5) AS effect FROM grown GROUP BY item_id),
new_users AS (
    SELECT user_id, count(*) AS n, sum(rating - mu - new_items.effect) / (count(*) + 5) AS effect
    FROM grown JOIN new_items USING (item_id)
    GROUP BY user_id
)
SELECT 'item' AS side, item_id AS id, coalesce(item_n, 0) AS old_n, n AS new_n, i AS old_effect, effect AS new_effect
FROM new_items LEFT JOIN items USING (item_id)
UNION ALL
SELECT 'user', user_id, coalesce(user_n, 0), n, u, effect FROM new_users LEFT JOIN users USING (user_id)
