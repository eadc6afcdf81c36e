SELECT hashtag, CAST(sum(n_uses) AS BIGINT) AS n_uses, max(last_day) AS last_day
FROM (SELECT hashtag, n_uses, last_day FROM hashtag_totals
      UNION ALL SELECT hashtag, count(*), max(day) FROM occurrences GROUP BY hashtag)
GROUP BY hashtag
