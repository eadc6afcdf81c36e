SELECT CAST(row_number() OVER (ORDER BY n_tweets DESC, lang) - 1 AS BIGINT) AS rank, lang, n_tweets
FROM language_activity
