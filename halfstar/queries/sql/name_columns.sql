SELECT f[1] AS user_id, coalesce(f[2], '') AS item_id, coalesce(f[3], '') AS rating,
       coalesce(array_to_string(f[4:], '::'), '') AS ts
FROM (SELECT string_split(line, '::') AS f FROM rating_lines)
