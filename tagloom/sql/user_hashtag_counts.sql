SELECT user_id, hashtag, count(*) AS n_uses FROM occurrences GROUP BY user_id, hashtag
