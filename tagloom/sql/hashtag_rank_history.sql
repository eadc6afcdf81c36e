SELECT hashtag, day, rank, n_uses,
       lag(rank) OVER (PARTITION BY hashtag ORDER BY day) AS prev_rank,
       lag(rank) OVER (PARTITION BY hashtag ORDER BY day) - rank AS climb
FROM daily_top_hashtags
