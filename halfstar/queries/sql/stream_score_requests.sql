WITH $tables,
$fixed_penalty,
$bias
SELECT request_id, mu + coalesce(i, 0) + coalesce(u, 0) AS prediction,
       CASE WHEN i + u IS NOT NULL THEN 'both' WHEN i IS NOT NULL THEN 'item' WHEN u IS NOT NULL THEN 'user'
            ELSE 'none' END AS basis
FROM score_requests LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id), overall
