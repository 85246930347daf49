WITH $tables,
$feed
SELECT user_id, item_id, rating, ts, event_id
FROM (SELECT * FROM train UNION ALL BY NAME SELECT * FROM feed)
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
) = 1
