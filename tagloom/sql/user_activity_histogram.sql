SELECT n_tweets, count(*) AS n_users FROM user_activity GROUP BY n_tweets
