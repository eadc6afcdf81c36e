SELECT lang, count(*) AS n_tweets FROM tweets GROUP BY lang
