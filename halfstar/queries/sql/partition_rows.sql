WITH $tables,
facts AS (SELECT * FROM train),
$warm_holdout
SELECT CASE WHEN drawn THEN 'held' ELSE 'kept' END AS part, user_id, item_id, rating, ts FROM outer_draw
