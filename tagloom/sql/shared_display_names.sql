SELECT user_name, count(DISTINCT user_id) AS n_users, list_sort(list(DISTINCT user_id)) AS user_ids
FROM tweets WHERE user_name <> '' GROUP BY user_name HAVING count(DISTINCT user_id) >= 2
