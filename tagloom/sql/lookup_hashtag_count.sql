SELECT hashtag, n_uses FROM hashtag_users WHERE hashtag = (SELECT hashtag FROM top_hashtags WHERE rank = 0)
