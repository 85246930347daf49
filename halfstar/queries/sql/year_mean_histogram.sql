WITH $tables,
spread AS (SELECT 1 AS min_support, avg(rating) AS x FROM train GROUP BY year),
$histogram
SELECT * EXCLUDE (min_support) FROM bins
