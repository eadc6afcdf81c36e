-- Streaming ingest ends with exactly the batch ingest rows.
SELECT tweet_id, day, lang, user_id, user_name, hashtags FROM tweets
