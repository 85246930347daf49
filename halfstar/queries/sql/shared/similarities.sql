-- Every rated pair's residual, and the cosine between all movies with five common raters, by brute force.
cells AS (SELECT user_id, item_id, avg(e) AS e FROM fitted GROUP BY user_id, item_id),
similarities AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_common,
           round(sum(a.e * b.e) / sqrt(sum(a.e ^ 2) * sum(b.e ^ 2)), 9) AS similarity
    FROM cells AS a JOIN cells AS b ON a.user_id = b.user_id AND a.item_id != b.item_id
    GROUP BY a.item_id, b.item_id
    HAVING count(*) >= 5 AND least(sum(a.e ^ 2), sum(b.e ^ 2)) >= 1e-12 AND similarity > 0
)
