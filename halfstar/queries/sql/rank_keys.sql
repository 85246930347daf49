WITH $tables
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating,
       row_number() OVER (ORDER BY avg(rating) DESC, item_id) AS rank
FROM train
GROUP BY item_id
