"""Data-quality and exploration reports over the canonical tables.

All are keyed reductions or bounded per-key windows over pre-aggregated rows,
so a hot user, hashtag or tweet id is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagloom.functions.created_at import created_at_hour, created_at_timestamp, created_day
from tagloom.operators.rankings import top_k, top_k_per_group
from tagloom.schemas import RANKING_DEPTH, TWEET_COLUMNS


def dedup_tweets(tweets: DataFrame) -> DataFrame:
    """One row per non-empty tweet id; rows without an id are kept as they are.

    The kept copy is the least by (day, lang, user_id, user_name, hashtags),
    computed as ``min(struct(...))`` per id, which combines copies map-side
    even if one id were repeated very often. Rows without an id are grouped by
    their whole content and re-expanded to their original number, so both
    kinds of rows go through one aggregation over one scan.
    """
    row = F.struct("day", "lang", "user_id", "user_name", "hashtags")
    no_id = F.col("tweet_id") == F.lit("")
    grouped = tweets.groupBy("tweet_id", F.when(no_id, row).alias("_whole")).agg(
        F.min(row).alias("best"), F.count(F.lit(1)).alias("_n")
    )
    copies = F.when(F.col("tweet_id") == F.lit(""), F.col("_n")).otherwise(F.lit(1)).cast("int")
    return grouped.select(
        "tweet_id", "best.*", F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")
    ).select(*TWEET_COLUMNS)


def duplicate_tweet_report(tweets: DataFrame) -> DataFrame:
    """Tweet ids seen in two or more rows, with copies, first/last day and distinct days."""
    return (
        tweets.where(F.col("tweet_id") != F.lit(""))
        .groupBy("tweet_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("n_days"),
        )
        .where(F.col("n_copies") >= 2)
    )


def late_tweet_report(tweets_with_created_at: DataFrame) -> DataFrame:
    """Tweets per (file day, creation day), with the lag in days."""
    dated = tweets_with_created_at.select("day", created_day(F.col("created_at")).alias("created_day"))
    return (
        dated.groupBy("day", "created_day")
        .agg(F.count(F.lit(1)).alias("n_tweets"))
        .select(
            "day",
            "created_day",
            F.date_diff("day", "created_day").cast("bigint").alias("days_late"),
            "n_tweets",
        )
    )


def hashtag_case_groups(hashtag_counts: DataFrame) -> DataFrame:
    """Hashtags sharing a lower-case form but written in several spellings."""
    return (
        hashtag_counts.groupBy(F.lower("hashtag").alias("folded"))
        .agg(
            F.sort_array(F.collect_list("hashtag")).alias("spellings"),
            F.sum("n_uses").cast("bigint").alias("n_uses"),
        )
        .where(F.size("spellings") >= 2)
    )


def hashtag_day_over_day(daily_counts: DataFrame) -> DataFrame:
    """Each (day, hashtag) count beside the count on the previous calendar day.

    The window is partitioned by hashtag over already aggregated daily rows, so
    each partition holds at most one row per day, however popular the tag.
    """
    w = Window.partitionBy("hashtag").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_n = F.lag("n_uses").over(w)
    prev = F.when(prev_day == F.date_sub("day", 1), prev_n).otherwise(F.lit(0)).cast("bigint")
    return daily_counts.select("day", "hashtag", "n_uses", prev.alias("prev_n_uses")).withColumn(
        "change", F.col("n_uses") - F.col("prev_n_uses")
    )


def hashtag_first_day(daily_counts: DataFrame) -> DataFrame:
    """First and last day of use, days used and total uses per hashtag."""
    return daily_counts.groupBy("hashtag").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n_uses").cast("bigint").alias("n_uses"),
    )


def cumulative_daily_hashtag_counts(daily_counts: DataFrame, end_day) -> DataFrame:
    """Running total per hashtag for every calendar day from its first use to ``end_day``.

    Each tag's calendar is generated from its own first day (``sequence``), the
    daily counts are joined on (hashtag, day) and summed with a running window
    partitioned by hashtag, whose partitions hold at most one row per day.
    """
    daily_counts = daily_counts.where(F.col("day") <= F.lit(end_day).cast("date"))
    first = daily_counts.groupBy("hashtag").agg(F.min("day").alias("first_day"))
    calendar = first.select(
        "hashtag", F.explode(F.sequence("first_day", F.lit(end_day).cast("date"))).alias("day")
    )
    filled = calendar.join(daily_counts.select("hashtag", "day", "n_uses"), ["hashtag", "day"], "left")
    w = Window.partitionBy("hashtag").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "day", "hashtag", F.sum(F.coalesce("n_uses", F.lit(0))).over(w).cast("bigint").alias("n_uses_to_date")
    )


def top_hashtags_by_language(occurrences: DataFrame, k: int = 10) -> DataFrame:
    """Per language code, the k most used hashtags, ranked from 0."""
    counts = occurrences.groupBy("lang", "hashtag").agg(F.count(F.lit(1)).alias("n_uses"))
    return top_k_per_group(counts, k, ["lang"], "n_uses", "hashtag").select("lang", "rank", "hashtag", "n_uses")


def hashtag_cooccurrence(tweets: DataFrame) -> DataFrame:
    """Tweets containing each unordered pair of different hashtags.

    Pairs are formed within one tweet row from its distinct tags, so the work
    per row is bounded by the tweet's own tag count; pair counts are combined
    map-side before the shuffle.
    """
    tags = F.array_sort(F.array_distinct("hashtags"))
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(1))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    multi = tweets.where(F.size(F.array_distinct("hashtags")) >= 2)
    return (
        multi.select(F.inline(pairs))
        .where(F.col("tag_a") < F.col("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("n_tweets"))
    )


def hashtag_distinct_users(occurrences: DataFrame) -> DataFrame:
    """Distinct user ids and occurrences per hashtag."""
    return occurrences.groupBy("hashtag").agg(
        F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_uses")
    )


def user_distinct_hashtags(occurrences: DataFrame) -> DataFrame:
    """Distinct exact hashtags and occurrences per user."""
    return occurrences.groupBy("user_id").agg(
        F.count_distinct("hashtag").alias("n_hashtags"), F.count(F.lit(1)).alias("n_uses")
    )


def user_name_history(tweets: DataFrame) -> DataFrame:
    """Every name of each user seen under two or more names, with when it was used."""
    per_name = tweets.groupBy("user_id", "user_name").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_tweets")
    )
    # Names are counted apart, so one user with very many of them does not fill a single task.
    renamed = per_name.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_names")).where(F.col("n_names") >= 2)
    return per_name.join(renamed, "user_id", "left_semi")


def shared_display_names(tweets: DataFrame) -> DataFrame:
    """Non-empty display names used by two or more user ids, with the ids sorted."""
    pairs = tweets.where(F.col("user_name") != F.lit("")).select("user_name", "user_id").distinct()
    return (
        pairs.groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("n_users"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("n_users") >= 2)
    )


def top_users(user_activity: DataFrame, k: int = 100) -> DataFrame:
    """The k most active users, ranked from 0; ties by user id."""
    return top_k(user_activity.select("user_id", "user_name", "n_tweets"), k, "n_tweets", "user_id").select(
        "rank", "user_id", "user_name", "n_tweets"
    )


def top_users_per_hashtag(occurrences: DataFrame, k: int = 3) -> DataFrame:
    """Per hashtag, the k users with the most occurrences, ranked from 0."""
    counts = occurrences.groupBy("hashtag", "user_id").agg(F.count(F.lit(1)).alias("n_uses"))
    return top_k_per_group(counts, k, ["hashtag"], "n_uses", "user_id").select("hashtag", "rank", "user_id", "n_uses")


def hourly_hashtag_counts(occurrences_with_created_at: DataFrame) -> DataFrame:
    """Occurrences per creation hour (UTC) and hashtag; undated occurrences left out."""
    return (
        occurrences_with_created_at.select(created_at_hour(F.col("created_at")).alias("hour"), "hashtag")
        .where(F.col("hour").isNotNull())
        .groupBy("hour", "hashtag")
        .agg(F.count(F.lit(1)).alias("n_uses"))
    )


def hashtag_count_histogram(tweets: DataFrame) -> DataFrame:
    """Tweets per number of hashtags in the tweet."""
    return tweets.groupBy(F.size("hashtags").cast("bigint").alias("n_tags")).agg(
        F.count(F.lit(1)).alias("n_tweets")
    )


def user_activity_histogram(user_activity: DataFrame) -> DataFrame:
    """Users per tweet count."""
    return user_activity.groupBy("n_tweets").agg(F.count(F.lit(1)).alias("n_users"))


def user_top_hashtags(user_hashtag_counts: DataFrame, k: int = 5) -> DataFrame:
    """Per user, the k hashtags the user used most, ranked from 0; ties by tag."""
    return top_k_per_group(user_hashtag_counts.select("user_id", "hashtag", "n_uses"), k, ["user_id"], "n_uses", "hashtag").select(
        "user_id", "rank", "hashtag", "n_uses"
    )


def hashtag_rank_history(daily_top_hashtags: DataFrame) -> DataFrame:
    """Per ranked hashtag, its rank on each day it was ranked, with the rank of
    its previous ranked day (null on its first) and the change (positive when
    it climbed). The window holds at most one row per day per tag."""
    w = Window.partitionBy("hashtag").orderBy("day")
    prev = F.lag("rank").over(w)
    return daily_top_hashtags.select(
        "hashtag", "day", "rank", "n_uses", prev.alias("prev_rank"), (prev - F.col("rank")).alias("climb")
    )


def trending_hashtags(daily_counts: DataFrame, first_day, k: int = RANKING_DEPTH) -> DataFrame:
    """Per day, the k hashtags whose use rose most against their own past week.

    ``growth`` is the day's count over the past daily mean plus one. The first
    seven days, which have no full week behind them, are not ranked. The window
    over a hashtag holds at most one row per day.
    """
    past_week = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    counts = daily_counts.withColumn("prev_week_uses", F.coalesce(F.sum("n_uses").over(past_week), F.lit(0)))
    # Different fractions stay apart in a decimal where a double could round them together.
    exact = (F.col("n_uses") * 7).cast("decimal(38,25)") / (F.col("prev_week_uses") + 7).cast("decimal(12,0)")
    ranked = top_k_per_group(
        counts.where(F.col("day") >= F.date_add(F.lit(first_day).cast("date"), 7)).withColumn("_exact", exact),
        k, ["day"], "_exact", "hashtag",
    )
    growth = F.col("n_uses") / (F.col("prev_week_uses") / F.lit(7.0) + F.lit(1.0))
    return ranked.select("day", "rank", "hashtag", "n_uses", "prev_week_uses", growth.alias("growth"))


def user_hashtag_followers(tweets_with_followers: DataFrame) -> DataFrame:
    """Per user and hashtag (null for tweets without one), the latest known
    follower count as one sortable number: the day, then the count."""
    known = F.unix_date("day").cast("bigint") * F.lit(2**31) + F.col("followers")
    return (
        tweets_with_followers.select("user_id", known.alias("latest"), F.explode_outer("hashtags").alias("hashtag"))
        .groupBy("user_id", "hashtag")
        .agg(F.max("latest").alias("latest"))
    )


def hashtag_reach(user_hashtag_followers: DataFrame) -> DataFrame:
    """Per hashtag, its users and the sum of their followers, each user once.

    A user's followers are the known count of the latest day, over all the
    user's tweets; 0 if none is known.
    """
    followers = user_hashtag_followers.groupBy("user_id").agg(
        F.coalesce(F.pmod(F.max("latest"), F.lit(2**31)), F.lit(0)).alias("followers")
    )
    return (
        user_hashtag_followers.where(F.col("hashtag").isNotNull())
        .join(followers, "user_id")
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("n_users"), F.sum("followers").cast("bigint").alias("reach"))
    )


def first_uses(tweets_with_created_at: DataFrame, known_hashtags: DataFrame) -> DataFrame:
    """When each user first used each hashtag that ``known_hashtags`` does not hold."""
    used = tweets_with_created_at.where(F.col("user_id") != F.lit("")).select(
        "user_id", created_at_timestamp(F.col("created_at")).alias("first_use"), F.explode("hashtags").alias("hashtag")
    )
    return (
        used.where(F.col("first_use").isNotNull())
        .groupBy("hashtag", "user_id")
        .agg(F.min("first_use").alias("first_use"))
        .join(known_hashtags.select("hashtag"), "hashtag", "left_anti")
    )


def influencers(first_uses: DataFrame, user_activity: DataFrame) -> DataFrame:
    """Users who introduced hashtags, with how many others took these up.

    A hashtag's introducers used it in the first second of its use; all its
    other users adopted it.
    """
    per_second = first_uses.groupBy("hashtag", "first_use").agg(F.count(F.lit(1)).alias("n"))
    origin = per_second.groupBy("hashtag").agg(
        F.min("first_use").alias("first_use"), (F.sum("n") - F.min_by("n", "first_use")).alias("n_adopters")
    )
    return (
        first_uses.join(origin, ["hashtag", "first_use"])
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_hashtags"), F.sum("n_adopters").cast("bigint").alias("n_adoptions"))
        .join(user_activity.select("user_id", "user_name"), "user_id")
        .select("user_id", "user_name", "n_hashtags", "n_adoptions")
    )
