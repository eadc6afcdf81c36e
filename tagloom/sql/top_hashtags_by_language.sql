SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY n_uses DESC, hashtag) - 1 AS BIGINT) AS rank, hashtag, n_uses
FROM (SELECT lang, hashtag, count(*) AS n_uses FROM occurrences GROUP BY lang, hashtag)
QUALIFY row_number() OVER (PARTITION BY lang ORDER BY n_uses DESC, hashtag) <= 10
