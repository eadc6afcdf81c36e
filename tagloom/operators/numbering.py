"""Row numbers over a sorted table, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tagloom.session import stored


def numbered(rows: DataFrame, order: list[str | Column], within: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with their ``number`` from 0 in the given order, gap-free within each
    group of equal ``within`` columns, and the ``group_size``.

    Every task sorts and numbers one range of the order. A row's number is its place
    there plus what the group holds in earlier ranges, which their sizes tell. A
    group of any size is thus spread over as many tasks as it fills. A null in
    ``within`` is a group like any other; the order among equal rows is arbitrary.

    The rows are read twice, once to find the ranges, so store what is costly to make.
    """
    keys = [*within, *order]
    placed = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id()),
        "sorted-rows",
    ).withColumn("_run", F.shiftright("_place", 33))
    parts = placed.groupBy(*within, "_run").agg(F.min("_place").alias("first"), F.count(F.lit(1)).alias("size"))
    group = W.partitionBy(*within)
    earlier = group.orderBy("_run").rowsBetween(W.unboundedPreceding, -1)
    begins = parts.select(
        *[F.col(c).alias(f"_{c}") for c in within], F.col("_run").alias("_of_run"), F.sum("size").over(group).alias("group_size"),
        (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    same = placed["_run"] == begins["_of_run"]
    for column in within:
        same &= placed[column].eqNullSafe(begins[f"_{column}"])
    return placed.join(begins, same).select(
        *[placed[c] for c in rows.columns], (F.col("_place") + F.col("shift")).alias("number"), "group_size"
    )
