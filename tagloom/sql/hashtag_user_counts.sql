SELECT hashtag, user_name, count(*) AS n_uses FROM occurrences GROUP BY hashtag, user_name
