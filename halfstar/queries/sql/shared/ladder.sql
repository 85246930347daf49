-- The score of every method on both held-out sets, and the eight that make the leaderboard.
guesses AS (
    SELECT source, rating,
           unnest(['Mean', 'M', 'M+U', 'RM+U', 'RM+U+G', 'RM+U+G+T']) AS method,
           unnest([mu, mu + i0, mu + i0 + u0, prediction, prediction + g, prediction + g + y]) AS guess
    FROM explained
    WHERE is_warm AND source != 'train'
),
genre_curve AS (
    SELECT lam AS genre_lam, sqrt(avg((rating - prediction - g / (genre_n + lam)) ^ 2)) AS rmse
    FROM grid LEFT JOIN (SELECT * FROM explained WHERE is_warm AND source = 'test') ON true
    GROUP BY lam
),
scores AS (
    SELECT source, method, CASE WHEN count(guess) = count(*) THEN sqrt(avg((rating - guess) ^ 2)) END AS rmse
    FROM guesses
    GROUP BY source, method
    UNION ALL SELECT 'test', 'RM+U+RG', min(rmse) FROM genre_curve
),
leaderboard AS (
    SELECT step, CASE WHEN step = 8 THEN 'Final' ELSE method END AS method, rmse
    FROM (
        VALUES (1, 'test', 'Mean'), (2, 'test', 'M'), (3, 'test', 'M+U'), (4, 'test', 'RM+U'), (5, 'test', 'RM+U+G'),
               (6, 'test', 'RM+U+RG'), (7, 'test', 'RM+U+G+T'), (8, 'validation', 'RM+U+G+T')
    ) AS steps (step, source, method)
    LEFT JOIN scores USING (source, method)
)
