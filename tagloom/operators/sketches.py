"""Approximate answers with bounded error and mergeable, bounded-size state.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which combine
per task before the shuffle and can be unioned across runs. Quantiles use the
Greenwald-Khanna summary of ``percentile_approx``. Heavy hitters use Spark's
frequent-items sketch with a proven error bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL bucket count: 2^14 buckets give about 0.8% standard error.
HLL_LG_K = 14


def _distinct_estimate(values) -> F.Column:
    # Prefixing keeps the empty id as a value of its own: the sketch ignores empty strings.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), values), HLL_LG_K)).cast("double")


def approx_distinct_users_per_hashtag(occurrences: DataFrame) -> DataFrame:
    """Estimated distinct user ids per hashtag."""
    return occurrences.groupBy("hashtag").agg(
        F.greatest(_distinct_estimate(F.col("user_id")), F.lit(1.0)).alias("n_users_estimate")
    )


def approx_distinct_users_per_day(tweets: DataFrame) -> DataFrame:
    """Estimated distinct user ids per file day."""
    return tweets.groupBy("day").agg(_distinct_estimate(F.col("user_id")).alias("n_users_estimate"))


def approx_top_hashtags(occurrences: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Hashtags used at least ``support`` of the time, with estimated counts.

    One frequent-items sketch is merged from the tasks' sketches, each of a size
    set by ``error`` alone. Its estimates exceed a true count by at most
    ``error / 2`` of all occurrences and are never below it. Tags estimated at
    ``support - error / 2`` or more are reported, which includes every tag at or
    above ``support`` and none below ``support - error``.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    # The sketch's error is 3.5 over its table size, a power of two filled to three quarters.
    tracked = 3 * 2 ** math.ceil(math.log2(7 / error)) // 4
    most = math.ceil(1 / (support - error))
    summary = occurrences.agg(
        F.expr(f"approx_top_k(hashtag, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return (
        summary.select("total", F.inline("top").alias("hashtag", "n_uses_estimate"))
        .where(F.col("n_uses_estimate") >= F.lit(support - error / 2) * F.col("total"))
        .select("hashtag", "n_uses_estimate")
    )


def approx_user_activity_quantiles(
    user_activity: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Estimated quantiles of tweets per user; rank error at most 1/accuracy."""
    est = user_activity.agg(
        F.percentile_approx("n_tweets", list(quantiles), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("n_tweets_estimate")))).select(
        F.col("q").cast("double"), F.col("n_tweets_estimate").cast("bigint")
    )
