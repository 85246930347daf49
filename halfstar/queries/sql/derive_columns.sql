SELECT *, make_timestamp(ts * 1000000)::DATE AS day,
       coalesce(rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5), false) AS valid,
       coalesce(rating IN (1, 2, 3, 4, 5), false) AS whole_star
FROM ratings
