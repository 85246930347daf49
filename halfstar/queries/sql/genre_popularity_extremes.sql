WITH $tables
SELECT side, row_number() OVER (PARTITION BY side ORDER BY sign * n, genres NULLS LAST)::INT AS rank, genres, n
FROM (SELECT genres, count(*) AS n FROM train GROUP BY genres),
     (VALUES ('most', -1), ('least', 1)) AS sides (side, sign)
QUALIFY rank <= 10
