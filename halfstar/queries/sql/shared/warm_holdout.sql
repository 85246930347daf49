-- A stratified tenth of `facts`, and the development set once cold rows are given back.
outer_strata AS (
    SELECT *, len(list_filter(breaks[2:], lambda b: b < rating))::INT AS stratum,
           md5(concat_ws('|', '1:outer', user_id, item_id, (rating * 2)::INT, ts)) AS ticket
    FROM facts, (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks FROM facts)
),
outer_draw AS (
    SELECT * EXCLUDE (breaks, ticket),
           (rank() OVER (PARTITION BY stratum ORDER BY ticket) - 1) * 10 < count(*) OVER (PARTITION BY stratum) AS drawn
    FROM outer_strata
),
warm AS (
    SELECT * EXCLUDE (stratum),
           NOT (drawn
                AND user_id IN (SELECT user_id FROM outer_draw WHERE NOT drawn)
                AND item_id IN (SELECT item_id FROM outer_draw WHERE NOT drawn)) AS in_dev
    FROM outer_draw
)
