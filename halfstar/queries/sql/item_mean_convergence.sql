WITH $tables,
steps AS (
    SELECT row_number() OVER so_far AS k, avg(rating) OVER so_far AS early_mean,
           avg(rating) OVER (PARTITION BY item_id) AS final_mean, avg(rating) OVER () AS mu
    FROM train
    WHERE ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY item_id ORDER BY ts, user_id, rating ROWS UNBOUNDED PRECEDING)
)
SELECT k, count(*) AS n_items, sqrt(avg((early_mean - final_mean) ^ 2)) AS gap_to_final,
       sqrt(avg((early_mean - mu) ^ 2)) AS gap_to_global
FROM steps
WHERE bit_count(k) = 1
GROUP BY k
