SELECT user_id, list_sort(list(hashtag)) AS hashtags FROM occurrences GROUP BY user_id
