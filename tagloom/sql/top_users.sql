SELECT CAST(row_number() OVER (ORDER BY n_tweets DESC, user_id) - 1 AS BIGINT) AS rank, user_id, user_name, n_tweets
FROM user_activity
ORDER BY n_tweets DESC, user_id
LIMIT 100
