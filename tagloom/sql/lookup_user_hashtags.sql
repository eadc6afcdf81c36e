-- Every hashtag occurrence of the most active user, by position in the sorted list.
SELECT CAST(u.pos - 1 AS BIGINT) AS position, u.hashtag
FROM (SELECT unnest(hashtags) AS hashtag, generate_subscripts(hashtags, 1) AS pos FROM user_hashtags
      WHERE user_id = (SELECT user_id FROM top_users WHERE rank = 0)) u
