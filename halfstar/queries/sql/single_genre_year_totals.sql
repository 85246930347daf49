WITH $tables,
$tags
SELECT genre, grouping(year) = 1 AS all_years, year, count(*) AS n, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM train JOIN tags USING (item_id)
GROUP BY GROUPING SETS ((genre, year), (genre))
