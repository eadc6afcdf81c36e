-- The most active user, looked up by exact id.
SELECT user_id, user_name, n_tweets FROM user_activity
WHERE user_id = (SELECT user_id FROM top_users WHERE rank = 0)
