WITH $tables,
$fixed_penalty,
$bias,
$four_effects
SELECT request_id, mu + i + u + g + y AS prediction,
       mu + coalesce(i, 0) + coalesce(u, 0) + coalesce(g, 0) + coalesce(y, 0) AS fallback,
       (4 - list_count([i, u, g, y]))::INT AS n_missing
FROM score_requests
LEFT JOIN movies USING (item_id)
LEFT JOIN items USING (item_id)
LEFT JOIN users USING (user_id)
LEFT JOIN genre_groups ON movies.genres IS NOT DISTINCT FROM genre_groups.genres
LEFT JOIN years ON year(make_timestamp(ts * 1000000)) IS NOT DISTINCT FROM years.year, overall
