WITH $tables,
$sampled_users
SELECT dense_rank() OVER (ORDER BY item_id)::INT AS item_pos, dense_rank() OVER (ORDER BY user_id)::INT AS user_pos,
       item_id, user_id, cell IS NOT NULL AS rated
FROM sampled_users
CROSS JOIN sampled_items
LEFT JOIN (SELECT DISTINCT user_id, item_id, 1 AS cell FROM histories) USING (user_id, item_id)
