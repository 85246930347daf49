WITH $feed
SELECT request_id, event_id, rating, feed.ts - r.ts AS wait_seconds
FROM score_requests AS r
LEFT JOIN feed ON feed.user_id = r.user_id AND feed.item_id = r.item_id AND feed.ts - r.ts BETWEEN 0 AND 604800
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY feed.ts, event_id) = 1
