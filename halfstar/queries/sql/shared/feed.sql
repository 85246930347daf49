-- The feed's valid events, each once, with their UTC day.
feed AS (
    SELECT DISTINCT event_id, user_id, item_id, rating, ts, make_timestamp(ts * 1000000)::DATE AS day
    FROM rating_feed
    WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
)
