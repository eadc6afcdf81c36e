"""Keyed aggregates over the canonical ``tweets`` table.

All counts are partial-plus-final reductions: each task combines its rows
before the shuffle, so a hot user or hashtag costs one pre-aggregated row per
task rather than one row per occurrence. List results are built from the long
``(key, item, n)`` form, so a collected list holds one entry per distinct item
of a key, never one per occurrence, and is only expanded at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tweets_with_hashtags(tweets: DataFrame) -> DataFrame:
    """Tweets whose hashtag list is not empty, unchanged."""
    return tweets.where(F.size("hashtags") > 0)


def hashtag_occurrences(tweets: DataFrame) -> DataFrame:
    """One row per hashtag occurrence with its tweet's columns."""
    return tweets.select(
        "tweet_id", "day", "lang", "user_id", "user_name", F.explode("hashtags").alias("hashtag")
    )


def user_activity(tweets: DataFrame) -> DataFrame:
    """Tweets per user, with the name of the user's latest day.

    ``max(struct(day, user_name))`` picks the latest day and, within it, the
    greatest name in code-point order: a deterministic, mergeable choice.
    Tweets are first counted per (user, day, name) with a hash aggregate, so
    the sort-based maximum over a string only sees those few distinct triples.
    """
    return user_activity_from_names(daily_user_names(tweets))


def daily_user_names(tweets: DataFrame) -> DataFrame:
    """Tweets per file day, user and display name."""
    return tweets.groupBy("day", "user_id", "user_name").agg(F.count(F.lit(1)).alias("n_tweets"))


def user_activity_from_names(daily_user_names: DataFrame) -> DataFrame:
    """``user_activity`` from its counts by day and name."""
    latest = F.max(F.struct("day", "user_name"))
    return (
        daily_user_names.groupBy("user_id")
        .agg(latest.alias("latest"), F.sum("n_tweets").cast("bigint").alias("n_tweets"))
        .select(
            "user_id",
            F.col("latest.user_name").alias("user_name"),
            F.col("latest.day").alias("last_day"),
            "n_tweets",
        )
    )


def language_activity(tweets: DataFrame) -> DataFrame:
    """Tweets per exact language code."""
    return tweets.groupBy("lang").agg(F.count(F.lit(1)).alias("n_tweets"))


def hashtag_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences per exact hashtag text."""
    return occurrences.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_uses"))


def daily_hashtag_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences per file day and exact hashtag."""
    return occurrences.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_uses"))


def user_hashtag_counts(occurrences: DataFrame) -> DataFrame:
    """Long form of per-user hashtag lists: occurrences per (user_id, hashtag)."""
    return occurrences.groupBy("user_id", "hashtag").agg(F.count(F.lit(1)).alias("n_uses"))


def hashtag_user_counts(occurrences: DataFrame) -> DataFrame:
    """Long form of per-hashtag name lists: occurrences per (hashtag, user_name)."""
    return occurrences.groupBy("hashtag", "user_name").agg(F.count(F.lit(1)).alias("n_uses"))


def user_daily_activity(tweets: DataFrame) -> DataFrame:
    """Tweets per (user_id, file day)."""
    return tweets.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n_tweets"))


def language_daily_activity(tweets: DataFrame) -> DataFrame:
    """Tweets per (file day, lang)."""
    return tweets.groupBy("day", "lang").agg(F.count(F.lit(1)).alias("n_tweets"))


def expand_sorted(pairs: Column) -> Column:
    """Expand an array of ``struct(item, n)`` into the sorted bag of items.

    The structs are sorted by item (unique within the array), then each item is
    repeated ``n`` times, which gives the bag in ascending code-point order.
    """
    ordered = F.sort_array(pairs)
    return F.flatten(F.transform(ordered, lambda p: F.array_repeat(p.getField("item"), p.getField("n").cast("int"))))


def bag_from_counts(long_form: DataFrame, key: str, item: str, n: str = "n_uses") -> DataFrame:
    """Per key, the sorted bag of items from ``(key, item, n)`` rows."""
    return long_form.groupBy(key).agg(
        expand_sorted(F.collect_list(F.struct(F.col(item).alias("item"), F.col(n).alias("n")))).alias("bag"),
        F.sum(n).alias("n_total"),
    )


def user_hashtags(tweets: DataFrame) -> DataFrame:
    """Per user with hashtags, every occurrence, sorted in code-point order."""
    return user_hashtag_lists(user_hashtag_counts(hashtag_occurrences(tweets)))


def user_hashtag_lists(user_hashtag_counts: DataFrame) -> DataFrame:
    """``user_hashtags`` from its long form."""
    return bag_from_counts(user_hashtag_counts, "user_id", "hashtag").select("user_id", F.col("bag").alias("hashtags"))


def hashtag_users(tweets: DataFrame) -> DataFrame:
    """Per hashtag, its occurrence count and the author name of each occurrence."""
    return hashtag_user_lists(hashtag_user_counts(hashtag_occurrences(tweets)))


def hashtag_user_lists(hashtag_user_counts: DataFrame) -> DataFrame:
    """``hashtag_users`` from its long form."""
    return bag_from_counts(hashtag_user_counts, "hashtag", "user_name").select(
        "hashtag", F.col("n_total").cast("bigint").alias("n_uses"), F.col("bag").alias("user_names")
    )
