SELECT user_id, count(DISTINCT hashtag) AS n_hashtags, count(*) AS n_uses FROM occurrences GROUP BY user_id
