WITH $lines
SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{1,18}') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(f[2], '[0-9]{1,18}') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
       CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?')
             AND TRY_CAST(f[3] AS DOUBLE) IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
            THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
       CASE WHEN len(f) = 4 AND regexp_full_match(f[4], '[0-9]{1,10}') THEN TRY_CAST(f[4] AS BIGINT) END AS ts
FROM rating_fields
