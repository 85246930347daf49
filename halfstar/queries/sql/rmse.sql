WITH $tables,
$fixed_penalty,
$bias
SELECT count(*) AS n_scored, count(*) - count(e) AS n_missing, sqrt(avg(e ^ 2)) AS rmse FROM tested
