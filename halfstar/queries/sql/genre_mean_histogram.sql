WITH $tables,
spread AS (
    SELECT min_support, avg(rating) AS x
    FROM train, (VALUES (1), (100)) AS supports (min_support)
    GROUP BY min_support, genres
    HAVING count(*) >= min_support
),
$histogram
SELECT * FROM bins
