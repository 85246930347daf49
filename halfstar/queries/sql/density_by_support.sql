WITH $tables,
users AS (SELECT user_id, floor(log2(count(*)))::INT AS user_band FROM train GROUP BY user_id),
items AS (SELECT item_id, floor(log2(count(*)))::INT AS item_band FROM train GROUP BY item_id),
filled AS (
    SELECT user_band, item_band, count(DISTINCT (user_id, item_id)) AS n
    FROM train JOIN users USING (user_id) JOIN items USING (item_id)
    GROUP BY user_band, item_band
)
SELECT user_band, item_band, n_users, n_items, coalesce(n, 0) AS n_pairs, n_pairs / (n_users * n_items) AS density
FROM (SELECT user_band, count(*) AS n_users FROM users GROUP BY user_band)
CROSS JOIN (SELECT item_band, count(*) AS n_items FROM items GROUP BY item_band)
LEFT JOIN filled USING (user_band, item_band)
