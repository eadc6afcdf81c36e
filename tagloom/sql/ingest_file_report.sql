SELECT p.file_name, p.day, p.n_lines, p.n_valid, p.n_dropped,
       coalesce(t.n_with_hashtags, 0) AS n_with_hashtags, coalesce(t.n_distinct_tweet_ids, 0) AS n_distinct_tweet_ids
FROM (SELECT file_name, any_value(day) AS day, count(*) AS n_lines,
             count(*) FILTER (WHERE reason IS NULL) AS n_valid,
             count(*) FILTER (WHERE reason IS NOT NULL) AS n_dropped
      FROM parsed_lines GROUP BY file_name) p
LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE len(hashtags) > 0) AS n_with_hashtags,
                  count(DISTINCT tweet_id) AS n_distinct_tweet_ids
           FROM tweets GROUP BY file_name) t USING (file_name)
