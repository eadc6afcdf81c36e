-- The author name of each occurrence of the most used hashtag, empty names hidden.
SELECT CAST(row_number() OVER (ORDER BY user_name) - 1 AS BIGINT) AS position, user_name
FROM (SELECT unnest(user_names) AS user_name FROM hashtag_users
      WHERE hashtag = (SELECT hashtag FROM top_hashtags WHERE rank = 0))
WHERE user_name <> ''
