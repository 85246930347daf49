-- Genre (g) and year (y) effects on the unregularized residuals, and every row with all four effects.
genre_groups AS (SELECT genres, count(*) AS genre_n, avg(rating - mu - i0 - u0) AS g FROM fitted GROUP BY genres),
years AS (
    SELECT year, count(*) AS year_n, avg(rating) AS year_mean, avg(rating - mu - i0 - u0 - g) AS y
    FROM fitted JOIN genre_groups ON fitted.genres IS NOT DISTINCT FROM genre_groups.genres
    GROUP BY year
),
explained AS (
    SELECT predicted.*, genre_n, g, y
    FROM predicted
    LEFT JOIN genre_groups ON predicted.genres IS NOT DISTINCT FROM genre_groups.genres
    LEFT JOIN years ON predicted.year IS NOT DISTINCT FROM years.year
)
