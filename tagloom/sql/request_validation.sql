-- Parameter rules per route; the first failing rule names the problem.
SELECT request_id, route, problem IS NULL AS valid, problem
FROM (
  SELECT request_id, route,
    CASE
      WHEN route NOT IN ('/user/tweets/:userId', '/user/userHashtags/:userId', '/user/tweetsByLang',
                         '/hashtag/usersByHashtag/:hashtagId', '/hashtag/count/:hashtagId',
                         '/hashtag/topk/:k', '/hashtag/topkByDay/:day/:k') THEN 'unknown_route'
      WHEN route IN ('/user/tweets/:userId', '/user/userHashtags/:userId')
           AND coalesce(user_id, '') = '' THEN 'missing_key'
      WHEN route IN ('/hashtag/usersByHashtag/:hashtagId', '/hashtag/count/:hashtagId')
           AND coalesce(hashtag, '') = '' THEN 'missing_key'
      WHEN route = '/hashtag/topkByDay/:day/:k'
           AND NOT (coalesce(regexp_full_match(day, '[0-9]+'), false)
                    AND length(ltrim(day, '0')) BETWEEN 1 AND 2
                    AND TRY_CAST(ltrim(day, '0') AS INTEGER) BETWEEN 1 AND 21) THEN 'bad_day'
      WHEN route IN ('/hashtag/topk/:k', '/hashtag/topkByDay/:day/:k')
           AND NOT (coalesce(regexp_full_match(k, '[0-9]+'), false) AND ltrim(k, '0') <> '') THEN 'bad_k'
    END AS problem
  FROM page_requests
)
