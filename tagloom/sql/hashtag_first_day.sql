SELECT hashtag, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, CAST(sum(n_uses) AS BIGINT) AS n_uses
FROM daily_hashtag_counts GROUP BY hashtag
