SELECT tweet_id, day, lang, user_id, user_name, hashtag FROM occurrences
