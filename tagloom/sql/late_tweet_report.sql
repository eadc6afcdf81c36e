SELECT day, CAST(created_ts AS DATE) AS created_day,
       CAST(day - CAST(created_ts AS DATE) AS BIGINT) AS days_late, count(*) AS n_tweets
FROM created_days GROUP BY ALL
