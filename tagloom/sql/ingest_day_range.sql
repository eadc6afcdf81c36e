SELECT tweet_id, day, lang, user_id, user_name, hashtags FROM tweets
WHERE day BETWEEN DATE '2020-03-05' AND DATE '2020-03-11'
