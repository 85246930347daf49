WITH $tables,
$fixed_penalty,
$bias,
effects AS (
    SELECT floor(log2(item_n))::INT AS band, count(DISTINCT item_id) AS n_items, count(*) AS n,
           sum(e) / (count(*) + 5) AS effect
    FROM fitted
    GROUP BY band
)
SELECT band, n_items, n, effect, count(e) AS n_scored, sqrt(avg(e ^ 2)) AS rmse_before,
       sqrt(avg((e - effect) ^ 2)) AS rmse_after
FROM effects LEFT JOIN tested ON floor(log2(item_n)) = band
GROUP BY band, n_items, n, effect
