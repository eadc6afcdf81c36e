SELECT user_id, user_name, min(day) AS first_day, max(day) AS last_day, count(*) AS n_tweets
FROM tweets
WHERE user_id IN (SELECT user_id FROM tweets GROUP BY user_id HAVING count(DISTINCT user_name) >= 2)
GROUP BY user_id, user_name
