SELECT hashtag, count(*) AS n_uses, list_sort(list(user_name)) AS user_names FROM occurrences GROUP BY hashtag
