-- The second draw, and the three sets under the names that the model statements use.
dev AS (SELECT * EXCLUDE (drawn) FROM warm WHERE in_dev),
inner_strata AS (
    SELECT *, len(list_filter(breaks[2:], lambda b: b < rating))::INT AS stratum,
           md5(concat_ws('|', '1:inner', user_id, item_id, (rating * 2)::INT, ts)) AS ticket
    FROM dev, (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks FROM dev)
),
inner_draw AS (
    SELECT * EXCLUDE (breaks, ticket),
           (rank() OVER (PARTITION BY stratum ORDER BY ticket) - 1) * 10 < count(*) OVER (PARTITION BY stratum) AS drawn
    FROM inner_strata
),
train AS (SELECT * FROM inner_draw WHERE NOT drawn),
sets AS (
    SELECT user_id, item_id, rating, ts, genres, year, CASE
        WHEN NOT drawn THEN 'train'
        WHEN user_id NOT IN (SELECT user_id FROM train) OR item_id NOT IN (SELECT item_id FROM train) THEN 'dropped'
        WHEN in_dev THEN 'test'
        ELSE 'validation' END AS source
    FROM (SELECT * FROM inner_draw UNION ALL BY NAME SELECT * FROM warm WHERE NOT in_dev)
),
stars AS (SELECT * FROM sets WHERE source != 'dropped'),
test AS (SELECT * FROM sets WHERE source = 'test')
