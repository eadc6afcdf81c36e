SELECT tweet_id, count(*) AS n_copies, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS n_days
FROM tweets WHERE tweet_id <> '' GROUP BY tweet_id HAVING count(*) >= 2
