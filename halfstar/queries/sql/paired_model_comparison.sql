WITH $tables,
$fixed_penalty,
$bias,
steps (step, method, baseline) AS (VALUES (1, 'M', 'Mean'), (2, 'M+U', 'M'), (3, 'RM+U', 'M+U')),
differences AS (
    SELECT step, user_id, (rating - guesses[step]) ^ 2 - (rating - guesses[step + 1]) ^ 2 AS d
    FROM (SELECT *, [mu, mu + i0, mu + i0 + u0, prediction] AS guesses FROM tested), steps
),
clusters AS (
    SELECT step, count(*) AS m, any_value(gain) AS gain, sum(d - gain) AS excess
    FROM (SELECT *, avg(d) OVER (PARTITION BY step) AS gain FROM differences)
    GROUP BY step, user_id
)
SELECT method, baseline, coalesce(sum(m), 0)::BIGINT AS n_scored, any_value(gain) AS gain,
       sqrt(sum(excess ^ 2)) / sum(m) AS std_error
FROM steps LEFT JOIN clusters USING (step)
GROUP BY method, baseline
