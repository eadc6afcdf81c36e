-- February totals and March activity combined per user; the later last_day's name wins.
SELECT user_id,
       max(user_name) FILTER (WHERE last_day = latest) AS user_name,
       max(latest) AS last_day,
       CAST(sum(n_tweets) AS BIGINT) AS n_tweets
FROM (SELECT *, max(last_day) OVER (PARTITION BY user_id) AS latest
      FROM (SELECT user_id, user_name, last_day, n_tweets FROM user_totals
            UNION ALL SELECT user_id, user_name, last_day, n_tweets FROM user_activity))
GROUP BY user_id
