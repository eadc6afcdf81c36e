SELECT r.request_id, r.user_id, a.user_name, a.n_tweets
FROM page_requests r JOIN user_activity a ON a.user_id = r.user_id
WHERE r.route = '/user/tweets/:userId'
