WITH $lines,
$warm_holdout,
$split
SELECT user_id, item_id, rating, ts, source AS split FROM sets
