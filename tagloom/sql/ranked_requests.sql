-- Valid ranking requests with their depth as a number (very long numbers mean "all").
SELECT *, CASE WHEN length(ltrim(k, '0')) > 9 THEN 999999999 ELSE TRY_CAST(ltrim(k, '0') AS BIGINT) END AS kn
FROM valid_requests WHERE route IN ('/hashtag/topk/:k', '/hashtag/topkByDay/:day/:k')
