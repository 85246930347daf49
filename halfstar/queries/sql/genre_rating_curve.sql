WITH $tables
SELECT *, row_number() OVER (ORDER BY mean_rating DESC, genres NULLS LAST) AS rank
FROM (SELECT genres, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY genres)
