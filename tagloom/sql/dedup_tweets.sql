SELECT tweet_id, day, lang, user_id, user_name, hashtags FROM tweets
WHERE tweet_id <> ''
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY day, lang, user_id, user_name, hashtags) = 1
UNION ALL
SELECT tweet_id, day, lang, user_id, user_name, hashtags FROM tweets WHERE tweet_id = ''
