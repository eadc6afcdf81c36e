SELECT date_trunc('hour', created_ts) AS hour, hashtag, count(*) AS n_uses
FROM (SELECT created_ts, unnest(hashtags) AS hashtag FROM created_days)
WHERE created_ts IS NOT NULL
GROUP BY ALL
