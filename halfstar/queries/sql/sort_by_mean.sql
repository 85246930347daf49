WITH $tables
SELECT genres, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY genres
ORDER BY mean_rating DESC, genres NULLS LAST
