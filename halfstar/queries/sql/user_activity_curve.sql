WITH $tables
SELECT *, row_number() OVER (ORDER BY n DESC, user_id) AS rank, log10(n) AS log10_n
FROM (SELECT user_id, count(*) AS n FROM train GROUP BY user_id)
