WITH $tables
SELECT year, count(*) AS n, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (year = first_year) AS new_users,
       avg(rating) AS mean_rating, avg((rating IN (1, 2, 3, 4, 5))::INT) AS whole_star_share
FROM (SELECT *, min(year) OVER (PARTITION BY user_id) AS first_year FROM train)
GROUP BY year
