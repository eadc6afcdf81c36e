"""Order of a corpus in which every stretch holds its sources by target weight.

Documents go in blocks of one source. Slot ``t`` of the order is given to a
block as a fair scheduler gives out processor time: the ``j``-th block of a
source with weight ``w`` may come from slot ``(j-1)/w`` on and is due by
``j/w``, and of the blocks that may come, the one due first does. At every slot,
each source is then less than one block away from its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def mix_sources(
    docs: DataFrame, source_col: str, id_col: str, weights: dict[str, float] | None = None,
    exponent: float = 0.7, block_docs: int = 8, cycle_slots: int = 1000,
) -> DataFrame:
    """The documents with their ``slot`` and their ``place`` in its block (both long,
    in place of columns so named).

    ``weights`` are the target weights by source; without them, a source weighs
    its number of documents to the power ``exponent``, which gives small sources
    more than their share. They are rounded to whole numbers of slots, at least
    one, in a cycle of about ``cycle_slots`` that repeats (sources without a
    given weight get one). When a source runs out, its later slots stay unused
    and the others keep their ratios, so every document has exactly one place.

    Documents without a source are a source of their own. Within a source, order
    follows a hash of the id. Repeated rows each have a place.

    A source that holds much of the data is numbered in many hashed groups at
    once, whose sizes give where each begins.
    """
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.xxhash64(F.col(source_col)).alias("source_key"), F.xxhash64(F.col(id_col)).alias("spot"),
    )
    turns = schedule(_quotas(keyed, docs, source_col, weights, exponent, cycle_slots))
    groups = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = keyed.withColumn("part", F.pmod("spot", F.lit(groups)).cast("int"))
    sizes = keyed.groupBy("source_key", "part").agg(F.count(F.lit(1)).alias("size"))
    earlier = W.partitionBy("source_key").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    begins = sizes.select("source_key", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("begin"))
    # The turns of a source stand in one array, so one small row per group tells
    # its documents all they need.
    guide = begins.join(turns, "source_key")
    within = W.partitionBy("source_key", "part").orderBy("spot")
    number = F.col("begin") + F.col("nth") - 1
    block = F.floor(number / block_docs)
    numbered = keyed.withColumn("nth", F.row_number().over(within)).join(guide, ["source_key", "part"])
    slot = F.floor(block / F.size("slots")) * F.col("cycle") + F.get("slots", (block % F.size("slots")).cast("int"))
    return numbered.select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("slot", "place")],
        slot.cast("bigint").alias("slot"), (number % block_docs).cast("bigint").alias("place"),
    )


def in_mixed_order(docs: DataFrame, source_col: str, id_col: str, **settings) -> DataFrame:
    """The documents, in their own columns, sorted into the mixed order."""
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col(source_col).alias("source"), F.col(id_col).alias("id"))
    mixed = mix_sources(kept, "source", "id", **settings).orderBy("slot", "place")
    return mixed.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def _quotas(keyed, docs, source_col, weights, exponent, cycle_slots) -> DataFrame:
    """``(source_key, quota)``: the slots of each source in a cycle."""
    if weights is None:
        weighed = keyed.groupBy("source_key").agg(F.pow(F.count(F.lit(1)).cast("double"), F.lit(exponent)).alias("weight"))
    else:
        given = F.lit(0.0)
        for source, weight in weights.items():
            given = F.when(F.col("source_key") == F.xxhash64(F.lit(source)), F.lit(float(weight))).otherwise(given)
        weighed = keyed.select("source_key").distinct().select("source_key", given.alias("weight"))
    total = F.sum("weight").over(W.partitionBy())
    share = F.coalesce(F.try_divide("weight", total), F.lit(0.0))
    return weighed.select("source_key", F.greatest(F.lit(1), F.round(share * cycle_slots)).cast("bigint").alias("quota"))


def schedule(quotas: DataFrame) -> DataFrame:
    """``(source_key, cycle, slots)``: the length of a cycle and the slots in it
    that each source of ``quotas(source_key, quota)`` gets, in order.

    Earliest deadline first over one cycle. The list of sources is a matter of
    configuration and is held in one row.
    """
    sources = quotas.agg(F.sort_array(F.collect_list(F.struct("source_key", "quota"))).alias("sources")).select(
        "sources", F.aggregate("sources", F.lit(0).cast("bigint"), lambda n, s: n + s["quota"]).alias("cycle")
    ).where("cycle > 0")
    cycle = F.col("cycle")

    def next_due(t: Column, done: Column) -> Column:
        def due(source: Column, i: Column) -> Column:
            n, quota = F.get(done, i), source["quota"]
            released = F.floor(n * cycle / quota) <= t
            return F.when((n < quota) & released, F.struct(F.ceil((n + 1) * cycle / quota).alias("deadline"), i.alias("i")))

        return F.array_min(F.transform("sources", due))["i"]

    def give(state: Column, t: Column) -> Column:
        chosen = F.transform(F.array(next_due(t, state["done"])), lambda i: F.struct(
            F.transform(state["done"], lambda n, k: n + F.when(k == i, 1).otherwise(0)).alias("done"),
            F.concat(state["order"], F.array(i)).alias("order"),
        ))
        return F.get(chosen, F.lit(0))

    start = F.struct(
        F.transform("sources", lambda s: F.lit(0).cast("bigint")).alias("done"), F.array().cast("array<int>").alias("order")
    )
    slots = F.sequence(F.lit(0).cast("bigint"), cycle - 1)
    order = sources.select("sources", "cycle", F.aggregate(slots, start, give, lambda s: s["order"]).alias("order"))
    return (
        order.select("sources", "cycle", F.posexplode("order").alias("slot", "i"))
        .groupBy(F.get("sources", F.col("i"))["source_key"].alias("source_key"), "cycle")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )
