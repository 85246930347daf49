WITH $tables,
$sampled_users
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, list(cell ORDER BY item_id) AS cells
FROM sampled_users
CROSS JOIN (SELECT DISTINCT item_id FROM histories)
LEFT JOIN (SELECT DISTINCT user_id, item_id, 1 AS cell FROM histories) USING (user_id, item_id)
GROUP BY user_id
