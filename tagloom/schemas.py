"""Column layouts of the canonical tables and the published results."""

from pyspark.sql import types as T

TWEETS = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])
TWEET_COLUMNS = [f.name for f in TWEETS.fields]

LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

USER_ACTIVITY = "user_id string, user_name string, last_day date, n_tweets bigint"
LANGUAGE_ACTIVITY = "lang string, n_tweets bigint"
USER_HASHTAGS = "user_id string, hashtags array<string>"
HASHTAG_USERS = "hashtag string, n_uses bigint, user_names array<string>"
TOP_HASHTAGS = "rank bigint, hashtag string, n_uses bigint"
DAILY_TOP_HASHTAGS = "day date, rank bigint, hashtag string, n_uses bigint"

# The six published result tables, in publishing order.
PUBLISHED = {
    "user_activity": USER_ACTIVITY,
    "language_activity": LANGUAGE_ACTIVITY,
    "user_hashtags": USER_HASHTAGS,
    "hashtag_users": HASHTAG_USERS,
    "top_hashtags": TOP_HASHTAGS,
    "daily_top_hashtags": DAILY_TOP_HASHTAGS,
}

# Depth of the overall and per-day hashtag rankings.
RANKING_DEPTH = 10000
