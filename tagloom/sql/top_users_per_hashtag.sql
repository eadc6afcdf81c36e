SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY n_uses DESC, user_id) - 1 AS BIGINT) AS rank, user_id, n_uses
FROM (SELECT hashtag, user_id, count(*) AS n_uses FROM occurrences GROUP BY hashtag, user_id)
QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY n_uses DESC, user_id) <= 3
