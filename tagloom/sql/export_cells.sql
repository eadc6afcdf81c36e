-- The six tables as wide-column cells in the legacy text layout.
SELECT 'tweets_by_user' AS table_name, user_id AS row_key, 'name' AS family, '' AS qualifier, user_name AS value FROM user_activity
UNION ALL SELECT 'tweets_by_user', user_id, 'numberTweets', '', CAST(n_tweets AS VARCHAR) FROM user_activity
UNION ALL SELECT 'tweets_by_lang', lang, 'numberTweets', '', CAST(n_tweets AS VARCHAR) FROM language_activity
UNION ALL SELECT 'users_hashtags', user_id, 'hashtags', '', array_to_string(list_transform(hashtags, lambda t: t || ','), '') FROM user_hashtags
UNION ALL SELECT 'users_by_hashtag', hashtag, 'count', '', CAST(n_uses AS VARCHAR) FROM hashtag_users
UNION ALL SELECT 'users_by_hashtag', hashtag, 'users', '', CAST(to_json(user_names) AS VARCHAR) FROM hashtag_users
UNION ALL SELECT 'topK_hashtags', CAST(rank AS VARCHAR), 'count', '', CAST(n_uses AS VARCHAR) FROM top_hashtags
UNION ALL SELECT 'topK_hashtags', CAST(rank AS VARCHAR), 'hashtag', '', hashtag FROM top_hashtags
UNION ALL SELECT 'topK_hashtags_by_day', strftime(day, '%Y-%m-%d') || '-' || CAST(rank AS VARCHAR), 'hashtag', 'count', CAST(n_uses AS VARCHAR) FROM daily_top_hashtags
UNION ALL SELECT 'topK_hashtags_by_day', strftime(day, '%Y-%m-%d') || '-' || CAST(rank AS VARCHAR), 'hashtag', 'name', hashtag FROM daily_top_hashtags
