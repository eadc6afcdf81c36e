"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(src, dst)``.

    The root is the least node of the component. Large-star and small-star
    steps alternate: the first hangs the larger neighbours of each node on its
    least neighbour, the second does the same for the smaller ones. A chain
    shortens by a factor each time, so a component of any diameter settles in
    a number of steps that grows with the logarithm of its size. Steps repeat
    until the links no longer change. Every step is checkpointed, so a lost
    executor repeats one step at most. Links with a null end and links from a
    node to itself join nothing; a node with only such links is not returned.
    """
    shared_dir(links.sparkSession)
    ends = links.where(F.col("src") != F.col("dst"))
    current = ends.select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")
    ).distinct().checkpoint()
    before = _digest(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        after = _digest(current)
        if after == before:
            return current.union(
                current.select(F.col("root").alias("node"), "root").distinct()
            )
        before = after


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("low"))
    return (
        both.join(least, "node")
        .where(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("low"))
    moved = links.join(least, "node").where(F.col("root") != F.col("low")).select(
        F.col("root").alias("node"), F.col("low").alias("root")
    )
    return least.select("node", F.col("low").alias("root")).union(moved).distinct()


def _digest(links: DataFrame) -> tuple:
    """Changes whenever the set of links changes."""
    mixed = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed)).first())
