-- Valid tweets with the creation date they carry (null when absent or malformed).
SELECT day, hashtags,
       CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}')
            THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') END AS created_ts
FROM tweets
