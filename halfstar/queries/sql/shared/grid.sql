-- The penalties 0, 0.5, ..., 10.
grid AS (SELECT step / 2 AS lam FROM range(21) AS steps (step))
