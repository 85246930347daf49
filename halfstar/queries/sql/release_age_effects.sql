WITH $tables,
$fixed_penalty,
$bias,
aged AS (
    SELECT source, e, year - TRY_CAST(regexp_extract(title, '\(([0-9]{4})\) *\z', 1) AS INT) AS age
    FROM (SELECT * FROM fitted UNION ALL SELECT * FROM tested) LEFT JOIN movies USING (item_id)
),
effects AS (SELECT age, count(*) AS n, sum(e) / (count(*) + 5) AS effect FROM aged WHERE source = 'train' GROUP BY age)
SELECT effects.age, n, effect, count(e) AS n_scored, sqrt(avg(e ^ 2)) AS rmse_before,
       sqrt(avg((e - effect) ^ 2)) AS rmse_after
FROM effects LEFT JOIN aged ON source = 'test' AND aged.age IS NOT DISTINCT FROM effects.age
GROUP BY effects.age, n, effect
