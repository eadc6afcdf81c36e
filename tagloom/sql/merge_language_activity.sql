-- Folding the last day into the totals of the others equals one run over all days.
SELECT lang, n_tweets FROM language_activity
