SELECT hashtag, count(DISTINCT user_id) AS n_users, count(*) AS n_uses FROM occurrences GROUP BY hashtag
