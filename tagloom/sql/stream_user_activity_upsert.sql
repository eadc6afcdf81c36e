SELECT user_id, user_name, last_day, n_tweets FROM merge_user_activity
