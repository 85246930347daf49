-- The valid rows of the three rating tables, each with its genres and UTC year.
stars AS (
    SELECT source, user_id, item_id, rating, ts, genres, year(make_timestamp(ts * 1000000))::INT AS year
    FROM (
        SELECT 'train' AS source, * FROM ratings
        UNION ALL SELECT 'test', * FROM test_ratings
        UNION ALL SELECT 'validation', * FROM validation_ratings
    ) LEFT JOIN movies USING (item_id)
    WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
),
train AS (SELECT * FROM stars WHERE source = 'train'),
test AS (SELECT * FROM stars WHERE source = 'test')
