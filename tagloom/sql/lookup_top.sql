SELECT rank, hashtag, n_uses FROM top_hashtags WHERE rank < 20 ORDER BY rank
