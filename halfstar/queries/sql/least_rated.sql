WITH $tables
SELECT row_number() OVER (ORDER BY count(*), genres NULLS LAST)::INT AS rank, genres, count(*) AS n
FROM train
GROUP BY genres
QUALIFY rank <= 10
