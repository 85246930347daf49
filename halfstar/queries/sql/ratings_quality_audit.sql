WITH pairs AS (SELECT count(*) AS n, count(DISTINCT rating) AS n_values FROM ratings GROUP BY user_id, item_id),
findings (finding, n) AS (
    SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'invalid_rating', count(*) FROM ratings
        WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
    UNION ALL SELECT 'unknown_item', count(*) FROM ratings ANTI JOIN movies USING (item_id)
    UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
    UNION ALL SELECT 'repeated_pair', coalesce(sum(n - 1), 0) FROM pairs
    UNION ALL SELECT 'conflicting_pair', coalesce(sum(n), 0) FROM pairs WHERE n_values > 1
)
SELECT finding, n::BIGINT AS n, n / (SELECT nullif(count(*), 0) FROM ratings) AS share FROM findings
