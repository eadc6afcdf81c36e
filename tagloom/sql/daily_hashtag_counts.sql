SELECT day, hashtag, count(*) AS n_uses FROM occurrences GROUP BY day, hashtag
