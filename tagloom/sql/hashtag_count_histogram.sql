SELECT CAST(len(hashtags) AS BIGINT) AS n_tags, count(*) AS n_tweets FROM tweets GROUP BY ALL
