SELECT CAST(row_number() OVER (ORDER BY n_uses DESC, hashtag) - 1 AS BIGINT) AS rank, hashtag, n_uses
FROM merge_hashtag_counts
ORDER BY n_uses DESC, hashtag
LIMIT 10000
