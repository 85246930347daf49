WITH $tables,
$fixed_penalty,
$bias,
$tags
SELECT user_id, genre, count(*) AS n, sum(e) / (count(*) + 5) AS affinity
FROM fitted JOIN tags USING (item_id)
GROUP BY user_id, genre
