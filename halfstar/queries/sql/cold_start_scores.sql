WITH $tables,
$fixed_penalty,
$bias
SELECT CASE WHEN is_warm THEN 'warm' WHEN i IS NOT NULL THEN 'new_user' WHEN u IS NOT NULL THEN 'new_item'
            ELSE 'both_new' END AS segment,
       count(*) AS n, sqrt(avg((rating - prediction) ^ 2)) AS rmse, avg(abs(rating - prediction)) AS mae,
       sqrt(avg((rating - least(greatest(prediction, 0.5), 5)) ^ 2) FILTER (prediction IS NOT NULL)) AS clipped_rmse
FROM predicted
WHERE source = 'validation'
GROUP BY segment
