WITH $tables,
sizes AS (
    SELECT 'user' AS side, count(*) AS n, avg(rating) AS mean FROM train GROUP BY user_id
    UNION ALL SELECT 'item', count(*), avg(rating) FROM train GROUP BY item_id
    UNION ALL SELECT 'genres', count(*), avg(rating) FROM train GROUP BY genres
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY side ORDER BY n DESC)
              <= ceil(count(*) OVER (PARTITION BY side) / 100) AS head
    FROM sizes
)
SELECT side, count(*) AS n_groups, min(n) AS min_n, median(n) AS median_n, max(n) AS max_n,
       count(*) FILTER (n >= 100) AS n_supported, avg(mean) AS mean_of_means,
       sum(n) FILTER (head) / sum(n) AS head_share
FROM placed
GROUP BY side
