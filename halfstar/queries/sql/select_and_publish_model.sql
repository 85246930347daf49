WITH $tables,
$grid,
$tuned_penalty,
$bias,
variants AS (
    SELECT basis, form, 3 * basis_place + form_place AS place
    FROM (VALUES ('raw', 0), ('consistent', 1)) AS bases (basis, basis_place),
         (VALUES ('plain', 0), ('damped', 1), ('shrunk', 2)) AS forms (form, form_place)
),
residuals AS (
    SELECT place, form, [genres] AS genre_key, [year] AS year_key,
           CASE WHEN basis = 'raw' THEN rating - mu - i0 - u0 ELSE e END AS rest
    FROM fitted, variants
),
held AS (
    SELECT source, rating - prediction AS e, [genres] AS genre_key, [year] AS year_key
    FROM predicted
    WHERE source != 'train' AND is_warm
),
genre_groups AS (
    SELECT place, lam AS genre_lam, genre_key,
           CASE form WHEN 'plain' THEN total / n WHEN 'damped' THEN total / n / (n + lam) ELSE total / (n + lam) END AS g
    FROM (SELECT place, form, genre_key, sum(rest) AS total, count(*) AS n FROM residuals GROUP BY ALL), grid
),
genre_scores AS (
    SELECT place, genre_lam, round(sqrt(avg((e - g) ^ 2)), 9) AS rmse
    FROM held JOIN genre_groups USING (genre_key)
    WHERE source = 'test'
    GROUP BY ALL
),
chosen AS (
    SELECT place, coalesce(first(genre_lam ORDER BY rmse, genre_lam), 0) AS genre_lam
    FROM variants LEFT JOIN genre_scores USING (place)
    GROUP BY place
),
genre_effects AS (SELECT * FROM genre_groups JOIN chosen USING (place, genre_lam)),
years AS (
    SELECT place, year_key, avg(rest - g) AS y FROM residuals JOIN genre_effects USING (place, genre_key) GROUP BY ALL
),
scores AS (
    SELECT place, sqrt(avg((e - g - coalesce(y, 0)) ^ 2) FILTER (source = 'test')) AS test_rmse,
           sqrt(avg((e - g - coalesce(y, 0)) ^ 2) FILTER (source = 'validation')) AS final_rmse
    FROM held JOIN genre_effects USING (genre_key) LEFT JOIN years USING (place, year_key)
    GROUP BY place
),
judged AS (
    SELECT *, row_number() OVER (ORDER BY round(test_rmse, 9), place) = 1 AS published
    FROM variants JOIN chosen USING (place) LEFT JOIN scores USING (place)
)
SELECT basis, form AS genre_form, lam, CASE WHEN form != 'plain' THEN genre_lam END AS genre_lam, test_rmse, published,
       CASE WHEN published THEN final_rmse END AS validation_rmse
FROM judged, penalty
