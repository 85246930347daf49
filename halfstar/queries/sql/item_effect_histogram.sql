WITH $tables,
spread AS (SELECT 1 AS min_support, avg(rating) - (SELECT avg(rating) FROM train) AS x FROM train GROUP BY item_id),
$histogram
SELECT * EXCLUDE (min_support) FROM bins
