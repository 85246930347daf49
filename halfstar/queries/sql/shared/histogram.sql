-- Thirty bins over `spread`, a table of values x per min_support.
widths AS (
    SELECT min_support, CASE WHEN max(x) = min(x) THEN 0.1 ELSE (max(x) - min(x)) / 29 END AS w
    FROM spread
    GROUP BY min_support
),
bins AS (
    SELECT min_support, bin, (bin - 0.5) * w AS lower, (bin + 0.5) * w AS upper, count(*) AS n
    FROM (SELECT *, ceil(x / w - 0.5 - 1e-8)::BIGINT AS bin FROM spread JOIN widths USING (min_support))
    GROUP BY min_support, bin, w
)
