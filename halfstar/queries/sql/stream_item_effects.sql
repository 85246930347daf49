WITH $feed,
newest AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
)
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating,
       sum(rating - (SELECT avg(rating) FROM newest)) / (count(*) + 5) AS effect
FROM newest
GROUP BY item_id
