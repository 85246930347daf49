WITH $tables,
$fixed_penalty,
$bias
SELECT prediction FROM tested
