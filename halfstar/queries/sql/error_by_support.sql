WITH $tables,
$fixed_penalty,
$bias
SELECT side, floor(log2(support))::INT AS band, count(*) AS n_scored,
       sqrt(avg((rating - mu - i0 - u0) ^ 2)) AS raw_rmse, sqrt(avg(e ^ 2)) AS shrunk_rmse
FROM (SELECT *, unnest(['user', 'item']) AS side, unnest([user_n, item_n]) AS support FROM tested)
GROUP BY side, band
