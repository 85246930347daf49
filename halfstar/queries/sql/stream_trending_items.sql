WITH $feed
SELECT last_day, row_number() OVER (PARTITION BY last_day ORDER BY count(*) DESC, item_id)::INT AS rank,
       item_id, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT *, day + unnest(range(7))::INT AS last_day FROM feed WHERE ts IS NOT NULL)
GROUP BY last_day, item_id
QUALIFY rank <= 10
