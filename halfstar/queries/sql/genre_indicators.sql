WITH $tags,
lists AS (SELECT item_id, list(genre ORDER BY genre) AS own FROM tags GROUP BY item_id),
vocabulary AS (SELECT coalesce(list(DISTINCT genre ORDER BY genre), []) AS known FROM tags)
SELECT item_id, coalesce(own, []) AS genre_list,
       list_transform(known, lambda genre: coalesce(list_contains(own, genre), false)::INT) AS flags
FROM movies LEFT JOIN lists USING (item_id), vocabulary
