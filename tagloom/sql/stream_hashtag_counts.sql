SELECT hashtag, n_uses FROM hashtag_counts
