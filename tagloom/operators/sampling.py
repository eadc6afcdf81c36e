"""Reproducible uniform sampling of tweets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.ingest import parse_lines
from tagloom.schemas import TWEET_COLUMNS

_SCALE = 1 << 53


def keep_with_probability(fraction: float, seed: int, *identity: str) -> Column:
    """True for about ``fraction`` of rows, decided per row from a seeded hash
    of columns that identify it, so the decision does not depend on
    partitioning or order and equal-looking rows from different lines are
    decided independently."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    u = F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))
    return u < F.lit(fraction)


def sample_tweets(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each valid tweet kept independently with probability ``fraction``.

    The sample is drawn before parsing from a line's file, number and text, so
    only the sampled lines are parsed and reruns give the same rows. A repeated
    line is two independent draws where lines are numbered; raw daily files have
    no numbers, so there its copies are kept or left together.
    """
    chosen = lines.where(keep_with_probability(fraction, seed, "file_name", "line_no", "line"))
    parsed = parse_lines(chosen).where(F.col("rec.reason").isNull())
    return parsed.select(
        F.col("rec.tweet_id").alias("tweet_id"),
        "day",
        F.col("rec.lang").alias("lang"),
        F.col("rec.user_id").alias("user_id"),
        F.col("rec.user_name").alias("user_name"),
        F.col("rec.hashtags").alias("hashtags"),
    ).select(*TWEET_COLUMNS)
