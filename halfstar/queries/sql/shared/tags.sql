-- Each movie's single genres.
tags AS (
    SELECT DISTINCT item_id, trim(piece, ' ') AS genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') != ''
)
