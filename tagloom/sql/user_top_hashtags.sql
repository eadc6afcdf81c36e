SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_uses DESC, hashtag) - 1 AS BIGINT) AS rank, hashtag, n_uses
FROM user_hashtag_counts
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_uses DESC, hashtag) <= 5
