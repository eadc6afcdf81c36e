SELECT CAST(c.day AS DATE) AS day, c.hashtag,
       CAST(sum(coalesce(d.n_uses, 0)) OVER (PARTITION BY c.hashtag ORDER BY c.day) AS BIGINT) AS n_uses_to_date
FROM (SELECT hashtag, unnest(generate_series(min(day), DATE '2020-03-21', INTERVAL 1 DAY)) AS day
      FROM daily_hashtag_counts GROUP BY hashtag) c
LEFT JOIN daily_hashtag_counts d ON d.hashtag = c.hashtag AND d.day = CAST(c.day AS DATE)
