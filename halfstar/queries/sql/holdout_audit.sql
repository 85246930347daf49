WITH $tables,
holdouts (source) AS (VALUES ('test'), ('validation')),
marked AS (
    SELECT source,
           user_id NOT IN (SELECT user_id FROM train) AS new_user,
           item_id NOT IN (SELECT item_id FROM train) AS new_item,
           coalesce(year, 0) NOT IN (SELECT coalesce(year, 0) FROM train) AS new_year,
           EXISTS (SELECT 1 FROM train AS t WHERE t.user_id = h.user_id AND t.item_id = h.item_id) AS seen_pair,
           EXISTS (
               SELECT 1 FROM train AS t
               WHERE t.user_id = h.user_id AND t.item_id = h.item_id AND t.rating = h.rating
                 AND t.ts IS NOT DISTINCT FROM h.ts
           ) AS leaked
    FROM stars AS h
    WHERE source != 'train'
),
shares AS (
    SELECT source, rating, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM stars
    GROUP BY source, rating
),
distances AS (
    SELECT held.source,
           1 - sum(CASE WHEN held.rating = fitted.rating THEN least(held.share, fitted.share) ELSE 0 END) AS d
    FROM shares AS held JOIN shares AS fitted ON fitted.source = 'train'
    GROUP BY held.source
)
SELECT source AS holdout, count(new_user) AS n,
       count(*) FILTER (new_user) AS n_new_user, count(*) FILTER (new_item) AS n_new_item,
       count(*) FILTER (new_year) AS n_new_year, count(*) FILTER (seen_pair) AS n_seen_pair,
       count(*) FILTER (leaked) AS n_leaked, any_value(d) AS distance
FROM holdouts LEFT JOIN marked USING (source) LEFT JOIN distances USING (source)
GROUP BY source
