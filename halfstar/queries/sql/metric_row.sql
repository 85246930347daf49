WITH $tables,
$fixed_penalty,
$bias
SELECT 'RM+U' AS method, sqrt(avg(e ^ 2)) AS rmse FROM tested
