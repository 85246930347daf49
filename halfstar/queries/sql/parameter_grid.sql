WITH $tables,
$grid
SELECT lam, avg(n / (n + lam)) AS kept, count(*) FILTER (n / (n + lam) <= 0.5) AS n_halved
FROM grid, (SELECT count(*) AS n FROM train GROUP BY item_id)
GROUP BY lam
