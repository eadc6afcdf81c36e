SELECT hashtag, n_uses, user_names FROM hashtag_users
