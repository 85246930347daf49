-- Item and user effects without a penalty (i0, u0) and with it (i, u), and every row with its effects.
overall AS (SELECT avg(rating) AS mu, count(*) AS n_fitted FROM train),
items AS (
    SELECT item_id, count(*) AS item_n, avg(rating - mu) AS i0, sum(rating - mu) / (count(*) + any_value(lam)) AS i
    FROM train, overall, penalty
    GROUP BY item_id
),
users AS (
    SELECT user_id, count(*) AS user_n, avg(rating - mu - i0) AS u0,
           sum(rating - mu - i) / (count(*) + any_value(lam)) AS u
    FROM train JOIN items USING (item_id), overall, penalty
    GROUP BY user_id
),
predicted AS (
    SELECT *, mu + coalesce(i, 0) + coalesce(u, 0) AS prediction, i + u IS NOT NULL AS is_warm
    FROM stars LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id), overall
),
fitted AS (SELECT *, rating - prediction AS e FROM predicted WHERE source = 'train'),
tested AS (SELECT *, rating - prediction AS e FROM predicted WHERE source = 'test' AND is_warm)
