SELECT user_id, day, count(*) AS n_tweets FROM tweets GROUP BY user_id, day
