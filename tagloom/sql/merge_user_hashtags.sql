SELECT user_id, hashtags FROM user_hashtags
