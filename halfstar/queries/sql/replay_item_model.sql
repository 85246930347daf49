WITH $tables,
pasts AS (
    SELECT user_id, item_id, rating, ts, avg(rating) OVER past AS past_mean,
           count(*) OVER own_past AS past_n, coalesce(sum(rating) OVER own_past, 0) AS past_total
    FROM train
    WHERE ts IS NOT NULL
    WINDOW past AS (ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           own_past AS (PARTITION BY item_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (past_total), past_mean + (past_total - past_n * past_mean) / (past_n + 5) AS prediction FROM pasts
