WITH $tables
SELECT *, row_number() OVER curve AS rank, log10(n) AS log10_n, sum(n) OVER curve / sum(n) OVER () AS running_share
FROM (SELECT item_id, count(*) AS n FROM train GROUP BY item_id)
WINDOW curve AS (ORDER BY n DESC, item_id)
