-- The hundred users with the smallest lots, their ratings, and likewise a hundred of the movies they rated.
sampled_users AS (SELECT user_id FROM train GROUP BY user_id ORDER BY md5('1:user_id|' || user_id) LIMIT 100),
histories AS (SELECT * FROM train SEMI JOIN sampled_users USING (user_id)),
sampled_items AS (SELECT item_id FROM histories GROUP BY item_id ORDER BY md5('1:item_id|' || item_id) LIMIT 100)
