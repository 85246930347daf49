WITH $tables
SELECT 'user' AS side, median(n) AS median_n FROM (SELECT count(*) AS n FROM train GROUP BY user_id)
UNION ALL SELECT 'item', median(n) FROM (SELECT count(*) AS n FROM train GROUP BY item_id)
