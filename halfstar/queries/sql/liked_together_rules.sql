WITH RECURSIVE likes AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating IN (4, 4.5, 5)),
everyone AS (SELECT count(DISTINCT user_id) AS n_users FROM likes),
holders (user_id, items) AS (
    SELECT DISTINCT user_id, []::BIGINT[] FROM likes
    UNION ALL
    SELECT user_id, list_append(items, item_id)
    FROM holders JOIN likes USING (user_id), everyone
    WHERE len(items) = 0 OR item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_id) >= greatest(20, n_users / 1000)
),
sets AS (SELECT items, count(*) AS n FROM holders GROUP BY items),
splits AS (SELECT items, unnest(items) AS item_id, n AS n_both FROM sets WHERE len(items) > 1)
SELECT liked.items AS liked_items, item_id, liked.n AS n_liked, single.n AS n_item, n_both,
       n_both / liked.n AS confidence, n_both / liked.n * n_users / single.n AS lift
FROM (SELECT *, list_filter(items, lambda other: other != item_id) AS rest FROM splits)
JOIN sets AS liked ON liked.items = rest JOIN sets AS single ON single.items = [item_id], everyone
WHERE 2 * n_both >= liked.n
