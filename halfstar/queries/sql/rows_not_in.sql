SELECT * FROM ratings AS r
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT * FROM test_ratings UNION ALL SELECT * FROM validation_ratings) AS h
    WHERE h.user_id = r.user_id AND h.item_id = r.item_id
      AND h.rating IS NOT DISTINCT FROM r.rating AND h.ts IS NOT DISTINCT FROM r.ts
)
