SELECT user_id, max(user_name) FILTER (WHERE day = last_day) AS user_name, max(last_day) AS last_day,
       count(*) AS n_tweets
FROM (SELECT user_id, user_name, day, max(day) OVER (PARTITION BY user_id) AS last_day FROM tweets)
GROUP BY user_id
