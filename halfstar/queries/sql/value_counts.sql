WITH $tables
SELECT genres, count(*) AS n FROM train GROUP BY genres
