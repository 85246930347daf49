SELECT user_id, ratings.item_id, rating, ts, title, genres, movies.item_id IS NOT NULL AS in_catalog,
       make_timestamp(ts * 1000000) AS rated_at, year(rated_at)::INT AS year
FROM ratings LEFT JOIN movies ON ratings.item_id = movies.item_id
