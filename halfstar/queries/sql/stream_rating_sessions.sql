WITH $feed,
paused AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true) AS opens
    FROM feed
    WHERE ts IS NOT NULL
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM paused)
GROUP BY user_id, sitting
