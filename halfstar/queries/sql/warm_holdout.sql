WITH $tables,
facts AS (SELECT * FROM train),
$warm_holdout
SELECT user_id, item_id, rating, ts, drawn, CASE WHEN in_dev THEN 'dev' ELSE 'validation' END AS split FROM warm
