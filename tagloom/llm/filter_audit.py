"""How filters of a corpus interact: what each removes first, and what it only repeats.

A document is removed by the first filter in the order of application that it fails.
With a row per set of failed filters (zero where it fails, a barrier where it passes)
and a row per order (the position of every filter), that step is the min-plus product
of the two: the least sum over all filters. One count per set then settles every order
at once, so the orders never meet the documents.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_FILTERS = 7
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def mark_repeats(docs: DataFrame, id_col: str, content_col: str, name: str) -> DataFrame:
    """``docs`` with the boolean column ``name``: whether a smaller id has the same content.

    Rows without an id are no copies and make none. Of rows that repeat the smallest
    id, all are the original. A content that many rows share is reduced to its smallest
    id before it is sent anywhere, and rows look theirs up by content and id together.
    """
    first = docs.groupBy(content_col).agg(F.min(id_col).alias("_first")).where("_first IS NOT NULL").select(
        F.col(content_col).alias("_content"), "_first")
    found = docs.join(first, docs[content_col].eqNullSafe(first["_content"]) & (docs[id_col] == first["_first"]), "left")
    return found.select(*docs.columns, (F.col(id_col).isNotNull() & F.col("_first").isNull()).alias(name))


def word_counts(text: Column) -> tuple[Column, Column]:
    """The number of words and of different words; only ASCII white space separates words."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return F.size(words), F.size(F.array_distinct(words))


def audit_filters(verdicts: DataFrame, part_col: str, filters: list[str], tallies: tuple[str, ...] = ()) -> DataFrame:
    """For every part, order of the filters and step in it: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (they fail its filter, but were removed before),
    ``unique_fails`` (they fail no other filter) and ``shapley`` (what the filter removes,
    summed over all orders); for each tally, ``<tally>_removed`` counts its documents.

    ``verdicts`` has a row per document with a boolean column for each filter, true where
    it fails, and for each tally; nulls count as false. ``filter_order`` joins the names
    of the filters; steps count from 1. Parts are those of the table, null included, and
    each has rows for all orders. Raises ``ValueError`` for no or more than seven filters.
    """
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"an audit takes 1 to {MOST_FILTERS} filters, got {len(filters)}")
    sets = verdicts.select(
        F.col(part_col).alias("part"), *[F.coalesce(F.col(f), F.lit(False)).alias(f"fails_{i}") for i, f in enumerate(filters)],
        *[F.coalesce(F.col(t), F.lit(False)).cast("int").alias(f"tally_{i}") for i, t in enumerate(tallies)],
    ).groupBy("part", *[f"fails_{i}" for i in range(len(filters))]).agg(
        F.count(F.lit(1)).alias("documents"), *[F.sum(f"tally_{i}").alias(f"tally_{i}") for i in range(len(tallies))])

    def settle(part: pd.DataFrame) -> pd.DataFrame:
        return removals(part, filters, tallies)

    counts = ["kept", "removed", "redundant", "unique_fails", "shapley", *[f"{t}_removed" for t in tallies]]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` bigint" for c in counts)
    return sets.groupBy("part").applyInPandas(settle, schema)


def removals(sets: pd.DataFrame, filters: list[str], tallies: tuple[str, ...]) -> pd.DataFrame:
    """The audit of one part from its sets of failed filters, at most two to the power of the filters."""
    n = len(filters)
    fails = sets[[f"fails_{i}" for i in range(n)]].to_numpy(bool)
    weight = sets["documents"].to_numpy(np.int64)
    orders = np.array(list(permutations(range(n))))
    position = np.argsort(orders, axis=1)
    barrier = np.where(fails, 0, n)
    step = np.minimum((barrier[:, None, :] + position).min(axis=2), n)  # by set and order; n: kept

    def lost(weights: np.ndarray) -> np.ndarray:
        """Sums of the weights by order and step of removal."""
        sums = np.zeros((len(orders), n + 1), np.int64)
        np.add.at(sums, (np.arange(len(orders)), step), weights[:, None])
        return sums[:, :n]

    removed = lost(weight)
    failed_here = fails[:, orders]  # by set, order and step
    earlier = step[:, :, None] < np.arange(n)
    alone = np.array([weight[fails[:, f] & (fails.sum(axis=1) == 1)].sum() for f in range(n)])
    everywhere = np.take_along_axis(removed, position, axis=1).sum(axis=0)
    columns = {
        "part": sets["part"].iloc[0], "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1), len(orders)), "kept": (weight.sum() - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(), "redundant": np.einsum("s,sok->ok", weight, failed_here & earlier).ravel(),
        "unique_fails": alone[orders].ravel(), "shapley": everywhere[orders].ravel(),
    }
    return pd.DataFrame(columns | {f"{t}_removed": lost(sets[f"tally_{i}"].to_numpy(np.int64)).ravel() for i, t in enumerate(tallies)})
