-- One row per hashtag occurrence.
SELECT tweet_id, day, lang, user_id, user_name, unnest(hashtags) AS hashtag, created_at
FROM tweets
