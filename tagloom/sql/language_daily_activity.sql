SELECT day, lang, count(*) AS n_tweets FROM tweets GROUP BY day, lang
