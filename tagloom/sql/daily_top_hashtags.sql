SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_uses DESC, hashtag) - 1 AS BIGINT) AS rank,
       hashtag, n_uses
FROM daily_hashtag_counts
QUALIFY row_number() OVER (PARTITION BY day ORDER BY n_uses DESC, hashtag) <= 10000
