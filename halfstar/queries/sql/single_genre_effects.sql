WITH $tables,
$fixed_penalty,
$bias,
$tags,
effects AS (
    SELECT genre, count(*) AS n, sum(e) / (count(*) + 5) AS effect FROM fitted JOIN tags USING (item_id) GROUP BY genre
),
shifts AS (SELECT item_id, avg(effect) AS shift FROM tags JOIN effects USING (genre) GROUP BY item_id)
SELECT genre, n, effect, count(e) AS n_scored, sqrt(avg(e ^ 2)) AS rmse_before, sqrt(avg((e - shift) ^ 2)) AS rmse_after
FROM effects LEFT JOIN (tested JOIN tags USING (item_id) JOIN shifts USING (item_id)) USING (genre)
GROUP BY genre, n, effect
