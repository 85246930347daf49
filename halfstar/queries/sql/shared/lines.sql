-- Both text tables cut into fields, and the facts that they yield.
rating_fields AS (
    SELECT line, list_transform(string_split(line, '::'), lambda field: trim(field, ' ')) AS f FROM rating_lines
),
rating_statuses AS (
    SELECT *, CASE
        WHEN len(f) != 4 THEN 'field_count'
        WHEN NOT (regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')) THEN 'bad_id'
        WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
        WHEN TRY_CAST(f[3] AS DOUBLE) NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'bad_rating'
        WHEN NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'bad_ts'
        ELSE 'ok' END AS status
    FROM rating_fields
),
parsed AS (
    SELECT line, status,
           CASE WHEN status = 'ok' THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN status = 'ok' THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
           CASE WHEN status = 'ok' THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
           CASE WHEN status = 'ok' THEN TRY_CAST(f[4] AS BIGINT) END AS ts
    FROM rating_statuses
),
listed AS (
    SELECT line,
           CASE WHEN regexp_full_match(f[1], ' *[0-9]{1,18} *') THEN TRY_CAST(f[1] AS BIGINT) END AS item_id,
           coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line, string_split(line, '::') AS f FROM movie_lines)
),
facts AS (
    SELECT user_id, item_id, rating, ts, title, genres, year(make_timestamp(ts * 1000000))::INT AS year
    FROM parsed
    LEFT JOIN (SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line) = 1) USING (item_id)
    WHERE status = 'ok'
)
