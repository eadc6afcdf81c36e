"""Long lists kept in segments of bounded length.

A hot user's hashtags or a hot hashtag's users can be more than one row can hold. A
segmented table has rows ``(key, segment, first_position, n_items, items)``; the
segments of a key, in order, make up its sorted list. Positions count from 0 over
the items that are not empty. Empty ones, which readers hide, stand before them in
segments of negative numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEGMENT_ITEMS = 10_000


def segmented(counts: DataFrame, key: str, item: str, size: int = SEGMENT_ITEMS) -> DataFrame:
    """The sorted lists of ``counts(key, item, n_uses)``, each item as often as it was
    used, in segments of at most ``size`` items.

    A key's items are added up separately for each beginning of three characters, whose
    totals tell where the next one starts, so no task sorts all items of a hot key.
    """
    start = F.substring(item, 1, 3)
    parts = counts.groupBy(F.col(key).alias("_key"), start.alias("_start")).agg(F.sum("n_uses").alias("part_uses"))
    whole = Window.partitionBy("_key")
    earlier = whole.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    n_empty = F.coalesce(F.sum(F.when(F.col("_start") == "", F.col("part_uses"))).over(whole), F.lit(0))
    begins = parts.select("_key", "_start", (F.coalesce(F.sum("part_uses").over(earlier), F.lit(0)) - n_empty).alias("part_begin"))
    # Where lists begin takes a row for each key or more, too many to send to every task.
    begins = begins.hint("merge")
    within = Window.partitionBy(key, "start").orderBy(item).rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("start", start).withColumn("before", F.coalesce(F.sum("n_uses").over(within), F.lit(0))).join(
        begins, (F.col(key) == F.col("_key")) & F.col("start").eqNullSafe(F.col("_start"))
    ).withColumn("begin", F.col("part_begin") + F.col("before")).withColumn("end", F.col("begin") + F.col("n_uses"))
    segment = lambda position: F.floor(position / size)
    cut = placed.select(key, item, "begin", "end", F.explode(F.sequence(segment(F.col("begin")), segment(F.col("end") - 1))).alias("segment"))
    first = F.greatest("begin", F.col("segment") * size)
    last = F.least("end", (F.col("segment") + 1) * size)
    shares = cut.select(key, "segment", first.alias("first"), (last - first).alias("n"), F.col(item).alias("item"))
    repeated = lambda share: F.array_repeat(share["item"], share["n"].cast("int"))
    return shares.groupBy(key, "segment").agg(
        F.min("first").alias("first_position"), F.sum("n").alias("n_items"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("first", "n", "item"))), repeated)).alias("items"),
    )


def joined(segments: DataFrame, key: str, items: str) -> DataFrame:
    """``(key, n_uses, items)``: every list in one row, for keys whose lists fit in one."""
    ordered = F.sort_array(F.collect_list(F.struct("segment", "items")))
    return segments.groupBy(key).agg(
        F.sum("n_items").alias("n_uses"), F.flatten(F.transform(ordered, lambda s: s["items"])).alias(items))


def positions(segments: DataFrame, *keys: str, item: str) -> DataFrame:
    """One row ``(*keys, position, item)`` for every item that is not empty."""
    shown = segments.where("segment >= 0").select(*keys, "first_position", F.posexplode("items").alias("place", item))
    return shown.select(*keys, (F.col("first_position") + F.col("place")).alias("position"), item)
