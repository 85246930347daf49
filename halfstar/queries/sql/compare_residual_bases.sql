WITH $tables,
$fixed_penalty,
$bias,
variants AS (
    SELECT *
    FROM (VALUES ('raw'), ('consistent')) AS bases (basis),
         (VALUES ('plain'), ('damped'), ('shrunk')) AS forms (form)
),
residuals AS (
    SELECT basis, form, [genres] AS genre_key, [year] AS year_key,
           CASE WHEN basis = 'raw' THEN rating - mu - i0 - u0 ELSE e END AS rest
    FROM fitted, variants
),
genre_groups AS (
    SELECT basis, form, genre_key, CASE form
        WHEN 'plain' THEN avg(rest)
        WHEN 'damped' THEN avg(rest) / (count(*) + 5)
        ELSE sum(rest) / (count(*) + 5) END AS g
    FROM residuals
    GROUP BY basis, form, genre_key
),
years AS (
    SELECT basis, form, year_key, avg(rest - g) AS y
    FROM residuals JOIN genre_groups USING (basis, form, genre_key)
    GROUP BY basis, form, year_key
),
scores AS (
    SELECT basis, form, CASE WHEN count(y) = count(*) THEN sqrt(avg((e - g - y) ^ 2)) END AS rmse
    FROM (SELECT e, [genres] AS genre_key, [year] AS year_key FROM tested)
    JOIN genre_groups USING (genre_key)
    LEFT JOIN years USING (basis, form, year_key)
    GROUP BY basis, form
)
SELECT basis, form AS genre_form, rmse FROM variants LEFT JOIN scores USING (basis, form)
