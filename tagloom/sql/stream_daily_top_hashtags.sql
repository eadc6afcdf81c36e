SELECT day, rank, hashtag, n_uses FROM daily_top_hashtags
