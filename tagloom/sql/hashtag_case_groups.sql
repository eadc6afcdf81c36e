SELECT lower(hashtag) AS folded, list_sort(list(hashtag)) AS spellings, CAST(sum(n_uses) AS BIGINT) AS n_uses
FROM hashtag_counts GROUP BY lower(hashtag) HAVING count(*) >= 2
