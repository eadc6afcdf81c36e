SELECT day, rank, hashtag, n_uses FROM daily_top_hashtags
WHERE day = DATE '2020-03-01' AND rank < 20 ORDER BY rank
