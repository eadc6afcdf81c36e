SELECT d.day, d.hashtag, d.n_uses, coalesce(p.n_uses, 0) AS prev_n_uses, d.n_uses - coalesce(p.n_uses, 0) AS change
FROM daily_hashtag_counts d
LEFT JOIN daily_hashtag_counts p ON p.hashtag = d.hashtag AND p.day = d.day - 1
