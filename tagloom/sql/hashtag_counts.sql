SELECT hashtag, count(*) AS n_uses FROM occurrences GROUP BY hashtag
