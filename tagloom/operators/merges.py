"""Folding new results into stored totals.

Every result of this library is a commutative, associative fold of its input:
counts add, lists concatenate, the display name is ``max(struct(day, name))``.
A merge is therefore a union of the stored rows with the new rows followed by
the same keyed reduction, one shuffle with map-side combining, never a join.
Merging is not idempotent (adding a day twice counts it twice), so callers
write merged results as a new version, never over the input they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.aggregates import expand_sorted


def merge_user_activity(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert user activity: counts add, the latest day's (greatest) name wins."""
    both = stored.select("user_id", "user_name", "last_day", "n_tweets").unionByName(
        new.select("user_id", "user_name", "last_day", "n_tweets")
    )
    return (
        both.groupBy("user_id")
        .agg(F.max(F.struct("last_day", "user_name")).alias("latest"), F.sum("n_tweets").alias("n_tweets"))
        .select(
            "user_id",
            F.col("latest.user_name").alias("user_name"),
            F.col("latest.last_day").alias("last_day"),
            F.col("n_tweets").cast("bigint"),
        )
    )


def merge_language_activity(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Language counts add."""
    both = stored.select("lang", "n_tweets").unionByName(new.select("lang", "n_tweets"))
    return both.groupBy("lang").agg(F.sum("n_tweets").cast("bigint").alias("n_tweets"))


def merge_hashtag_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Hashtag totals: counts add, ``last_day`` is the later of the two sides."""
    both = stored.select("hashtag", "n_uses", "last_day").unionByName(new.select("hashtag", "n_uses", "last_day"))
    return both.groupBy("hashtag").agg(
        F.sum("n_uses").cast("bigint").alias("n_uses"), F.max("last_day").alias("last_day")
    )


def _merge_bags(stored: DataFrame, new: DataFrame, key: str, bag: str) -> DataFrame:
    # Re-express each stored list in long form (item, n) before the shuffle, so a
    # key's lists are combined from distinct items rather than concatenated whole.
    def long_form(df: DataFrame) -> DataFrame:
        return df.select(key, F.explode(bag).alias("item")).groupBy(key, "item").agg(F.count(F.lit(1)).alias("n"))

    combined = long_form(stored).unionByName(long_form(new)).groupBy(key, "item").agg(F.sum("n").alias("n"))
    return combined.groupBy(key).agg(
        expand_sorted(F.collect_list(F.struct("item", "n"))).alias(bag), F.sum("n").cast("bigint").alias("_n")
    )


def merge_user_hashtags(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per-user hashtag lists concatenate and stay sorted."""
    return _merge_bags(stored, new, "user_id", "hashtags").select("user_id", "hashtags")


def merge_hashtag_users(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per-hashtag name lists concatenate and stay sorted; counts add."""
    merged = _merge_bags(stored, new, "hashtag", "user_names")
    return merged.select("hashtag", F.col("_n").alias("n_uses"), "user_names")


def hashtag_totals_from_daily(daily_counts: DataFrame) -> DataFrame:
    """Hashtag totals with last day of use, from per-day counts."""
    return daily_counts.groupBy("hashtag").agg(
        F.sum("n_uses").cast("bigint").alias("n_uses"), F.max("day").alias("last_day")
    )


def merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Long-form occurrence counts add per key, whatever its columns."""
    keys = [c for c in stored.columns if c != "n_uses"]
    return stored.unionByName(new).groupBy(*keys).agg(F.sum("n_uses").cast("bigint").alias("n_uses"))


def replace_counts(stored: DataFrame, before: DataFrame, after: DataFrame, count: str = "n_uses") -> DataFrame:
    """Stored counts without those of ``before`` and with those of ``after``. Keys that
    nothing is left of go. What ``before`` holds must once have been counted."""
    keys = [c for c in stored.columns if c != count]
    changes = after.select(*keys, count).unionByName(before.select(*keys, (-F.col(count)).alias(count)))
    totals = stored.unionByName(changes).groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count))
    return totals.where(F.col(count) != 0)
