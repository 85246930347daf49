WITH $tables,
facts AS (SELECT * FROM train),
$warm_holdout
SELECT user_id, item_id, rating, ts, stratum, drawn AS held FROM outer_draw
