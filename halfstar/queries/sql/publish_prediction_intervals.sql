WITH $tables,
$fixed_penalty,
$bias,
banded AS (
    SELECT *, coalesce(length(user_n::VARCHAR), 0)::INT AS user_band,
           coalesce(length(item_n::VARCHAR), 0)::INT AS item_band, abs(rating - prediction) AS error
    FROM predicted
),
margins AS (
    SELECT user_band, item_band, list_sort(list(error))[(9 * (count(*) + 1) + 9) // 10] AS own
    FROM banded WHERE source = 'test'
    GROUP BY GROUPING SETS ((user_band, item_band), ())
),
applied AS (
    SELECT *, coalesce(own, (SELECT own FROM margins WHERE user_band IS NULL)) AS margin
    FROM banded LEFT JOIN margins USING (user_band, item_band) WHERE source = 'validation'
)
SELECT user_id, item_id, rating, ts, user_band, item_band, prediction, margin, error <= margin + 1e-9 AS covered
FROM applied
