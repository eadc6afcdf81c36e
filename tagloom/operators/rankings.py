"""Rankings: overall and per-group top-k with 0-based, gap-free ranks.

Ties are broken by the item text in code-point order, so a ranking is a
deterministic function of the counts and the result for k is a prefix of the
result for k + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagloom.schemas import RANKING_DEPTH

_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def check_depth(k: int) -> int:
    """Validate a ranking depth: an integer of at least 1."""
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer >= 1, got {k!r}")
    return k


def _rounded(count: Column) -> Column:
    """A count cut to its seven leading binary digits: below it by less than 2%, and one of
    a few thousand values however large counts get."""
    step = F.floor(F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(count)) - 6, F.lit(0))))
    return F.when(count > 0, count - count % step).otherwise(count).cast("bigint")


def _last_places(counts: DataFrame, k: int, count_col: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(*group_cols, least)``: a count that at least k rows of the group reach. Groups with
    fewer rows have none.

    It comes from a histogram, to which every task sends a few thousand rows at most.
    """
    histogram = counts.groupBy(*group_cols, _rounded(F.col(count_col)).alias("least")).agg(F.count(F.lit(1)).alias("n_rows"))
    reaching = F.sum("n_rows").over(Window.partitionBy(*group_cols).orderBy(F.desc("least")))
    return histogram.withColumn("reaching", reaching).where(F.col("reaching") >= k).groupBy(*group_cols).agg(
        F.max("least").alias("least"))


def top_k(counts: DataFrame, k: int, count_col: str, item_col: str) -> DataFrame:
    """The k rows with the largest counts, ranked 0..k-1.

    Rows below a bound on the last place are left out where they are, so the task that
    merges the others receives about k rows, and those that tie with the last one,
    from however many tasks.
    """
    check_depth(k)
    least = _last_places(counts, k, count_col).select("least").scalar()
    counts = counts.where(F.col(count_col) >= F.coalesce(least, F.lit(0)))
    order = [F.col(count_col).desc(), F.col(item_col).asc()]
    best = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)) - 1
    return best.select(rank.cast("bigint").alias("rank"), *[c for c in counts.columns])


def _ensure_group_limit(spark, k: int) -> None:
    # Per-group top-k is applied before the shuffle (WindowGroupLimit) only when
    # k is within this threshold; keep it at least as deep as the ranking.
    current = int(spark.conf.get(_GROUP_LIMIT_CONF, "1000"))
    if current < k:
        spark.conf.set(_GROUP_LIMIT_CONF, str(k))


def top_k_per_group(counts: DataFrame, k: int, group_cols: list[str], count_col: str, item_col: str) -> DataFrame:
    """Per group, the k rows with the largest counts, ranked from 0 in each group.

    The filter is on the 1-based ``row_number`` so Spark inserts a group limit on
    both sides of the shuffle: each task ships at most k rows per group.
    """
    check_depth(k)
    _ensure_group_limit(counts.sparkSession, k)
    w = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc(), F.col(item_col).asc())
    ranked = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    others = [c for c in counts.columns if c not in group_cols]
    return ranked.select(*group_cols, (F.col("_rn") - 1).cast("bigint").alias("rank"), *others)


def deep_top_k_per_group(counts: DataFrame, k: int, group_cols: list[str], count_col: str, item_col: str) -> DataFrame:
    """``top_k_per_group`` for few groups and a large k: only rows that reach a bound on
    their group's last place are sent to it."""
    check_depth(k)
    least = F.broadcast(_last_places(counts, k, count_col, tuple(group_cols)))  # one row for each group
    leading = counts.join(least, group_cols, "left").where(F.col(count_col) >= F.coalesce("least", F.lit(0)))
    return top_k_per_group(leading.select(*counts.columns), k, group_cols, count_col, item_col)


def top_hashtags(hashtag_counts: DataFrame, k: int = RANKING_DEPTH) -> DataFrame:
    """Overall hashtag ranking: rank, hashtag, n_uses."""
    return top_k(hashtag_counts.select("hashtag", "n_uses"), k, "n_uses", "hashtag").select(
        "rank", "hashtag", "n_uses"
    )


def daily_top_hashtags(daily_counts: DataFrame, k: int = RANKING_DEPTH) -> DataFrame:
    """Per file day hashtag ranking: day, rank, hashtag, n_uses."""
    return deep_top_k_per_group(daily_counts.select("day", "hashtag", "n_uses"), k, ["day"], "n_uses", "hashtag")
