SELECT lang, n_tweets FROM language_activity
