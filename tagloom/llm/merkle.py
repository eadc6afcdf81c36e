"""A manifest of a dataset: one root digest that vouches for every row, and for each
row a proof that leads from its own digest to the root.

The rows of a group, such as a source, form a tree, and the groups' roots form the
tree above. In every tree, runs of three neighbours become the digest of their
joined digests until one is left.

Rows are cut into blocks that fill a subtree. Blocks then meet in a butterfly: in
round after round, each swaps the digest it has reached with one block of either
neighbouring subtree, and all of them work out their common ancestor. So every block
knows the upper part of its rows' proofs when the root is reached, and nothing has to
be sent down the tree again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.numbering import numbered
from tagloom.session import stored

FANOUT = 3
BLOCK_LEVELS = 7
LOT = 1000  # blocks that share one copy of what is above their group

PROOFS = "id bigint, leaf string, subroot string, root string, proof string, folded_root string"


def sha256(data: str) -> str:
    return hashlib.sha256(data.encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """Lower-case hexadecimal SHA-256 of the values, each with its length in bytes
    before it, so that no two rows are written alike. A null is a dash."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def prove_rows(
    docs: DataFrame, source_col: str, id_col: str, columns: list[str], received: dict[str, Column],
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per document: its ``id``, ``leaf`` digest of ``columns``, the ``subroot``
    of its source, the ``root``, its ``proof``, and the ``folded_root`` that the proof
    gives for the document as ``received``, whose columns stand in for the originals.
    A document is intact if that equals the root.

    A proof has a step for each level from the row up, with slashes between. A step is
    the run that the node is in, with commas between and a star for the node itself;
    the next digest is that of the run joined with the star filled in.

    Within a source, rows follow each other by id, then by digest; sources by their
    bytes. A null source comes first, as do null ids. Repeated rows are leaves of their own.
    A table without rows has no tree and gives none.

    Texts are read once, where they lie; only digests are sorted and dealt into blocks
    of ``3 ** block_levels`` rows, so memory is bounded by a block.
    """
    held = [F.col(f"`{c}`") for c in columns]
    leaves = stored(docs.select(
        F.col(source_col).cast("string").alias("source"), F.col(id_col).cast("bigint").alias("id"), row_digest(held).alias("leaf"),
        row_digest([received.get(c, column) for c, column in zip(columns, held)]).alias("received"),
    ), "leaf-digests")
    rows = numbered(leaves, ["id", "leaf"], ("source",))
    block_rows = FANOUT ** block_levels
    blocks = stored(rows.withColumn("block", F.floor(F.col("number") / block_rows)), "numbered-leaves")

    def root_of_block(block: pa.Table) -> pa.Table:
        leaves, size = in_order(block)["leaf"].to_pylist(), block["group_size"][0].as_py()
        return pa.table({
            "source": block["source"][:1], "at": block["block"][:1], "size": [-(-size // block_rows)],
            "digest": levels_above(leaves, size, block_levels)[-1],
        })

    roots = blocks.groupBy("source", "block").applyInArrow(root_of_block, "source string, at bigint, size bigint, digest string")
    within = stored(exchange_roots(stored(roots, "block-roots"), ("source",)), "block-paths")
    sources = numbered(within.where("at = 0").select("source", "size", "digest"), ["source"])
    above = exchange_roots(stored(sources.select(
        F.col("number").alias("at"), F.col("group_size").alias("size"), "digest", "source", F.col("size").alias("blocks"),
    ), "source-roots"), (), ("source", "blocks"))
    # A source with many blocks gets a copy of the path above it for every lot of them.
    lots = above.select(
        F.col("source").alias("_source"), F.explode(F.expr(f"sequence(0, (blocks - 1) div {LOT})")).alias("_lot"),
        F.col("digest").alias("root"), F.col("path").alias("above"),
    )
    same = within["source"].eqNullSafe(lots["_source"]) & (F.floor(within["at"] / LOT) == lots["_lot"])
    paths = within.join(lots, same).select(
        "source", F.col("at").alias("block"), F.col("digest").alias("subroot"), "root", F.concat("path", "above").alias("path"))

    def prove(block: pa.Table, path: pa.Table) -> pa.Table:
        block, (path,) = in_order(block), path.to_pylist()
        leaves = block["leaf"].to_pylist()
        levels = levels_above(leaves, block["group_size"][0].as_py(), block_levels)
        proofs = [proof_in(levels, at) + path["path"] for at in range(len(leaves))]
        folded = [fold(digest, proof) for digest, proof in zip(block["received"].to_pylist(), proofs)]
        same = {name: pa.repeat(path[name], len(leaves)) for name in ("subroot", "root")}
        return pa.table({"id": block["id"], "leaf": block["leaf"], **same, "proof": proofs, "folded_root": folded})

    return blocks.groupBy("source", "block").cogroup(paths.groupBy("source", "block")).applyInArrow(prove, PROOFS)


def exchange_roots(nodes: DataFrame, tree: tuple[str, ...], kept: tuple[str, ...] = ()) -> DataFrame:
    """``nodes(*tree, at, size, digest, *kept)`` with the ``digest`` of their tree's root
    and the ``path`` of steps that leads there, each with a slash after it.

    ``at`` counts the ``size`` nodes of a tree from 0. Before a round, a node speaks
    for the subtree of ``span`` nodes around it, and after it for three times as many.
    It sends its digest to the node in its own place of either neighbouring subtree.
    The last subtree may have fewer nodes, which then each send to several.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    state, span = nodes.withColumn("path", F.lit("")), 1
    while span < largest:
        state, span = _swap(state, tree, kept, span), span * FANOUT
    return state


def _swap(nodes: DataFrame, tree: tuple[str, ...], kept: tuple[str, ...], span: int) -> DataFrame:
    at, size = F.col("at"), F.col("size")
    start = at - at % (span * FANOUT)  # the first node below the common ancestor
    spot, place = at % span, F.floor(at % (span * FANOUT) / span)

    def width(place: Column | int) -> Column:
        return F.least(F.lit(span), size - start - place * span)

    def receivers(other: int) -> Column:
        first, end = start + other * span, start + other * span + width(other)
        return F.when(first + spot < end, F.sequence(first + spot, end - 1, width(place))).otherwise(F.array())

    met = nodes.select(
        "*", place.alias("place"), F.explode(
            F.when(size > span, F.concat(*[receivers(i) for i in range(FANOUT)])).otherwise(F.array(at))).alias("to"),
    ).groupBy(*tree, F.col("to").alias("at")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run"),
        F.first(F.when(F.col("to") == at, F.struct("place", "path", *kept)), ignorenulls=True).alias("own"),
    )
    joined = F.array_join(F.transform("run", lambda n: n["digest"]), "")
    step = F.array_join(F.transform("run", lambda n: F.when(n["place"] == F.col("own.place"), "*").otherwise(n["digest"])), ",")
    return met.select(
        *tree, "at", "size", *[F.col("own")[c].alias(c) for c in kept],
        F.when(size > span, F.sha2(joined, 256)).otherwise(F.col("run")[0]["digest"]).alias("digest"),
        F.when(size > span, F.concat("own.path", step, F.lit("/"))).otherwise(F.col("own.path")).alias("path"),
    )


def in_order(block: pa.Table) -> pa.Table:
    return block.sort_by("number")


def levels_above(leaves: list[str], tree_size: int, most: int) -> list[list[str]]:
    """The digests of a block level by level, from its leaves to its one root. A block of
    a larger tree is raised to its full height, also where it has few leaves."""
    levels, span = [leaves], 1
    while span < tree_size and len(levels) <= most:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
        span *= FANOUT
    return levels


def proof_in(levels: list[list[str]], at: int) -> str:
    """The steps from a leaf to the root of its block, each with a slash after it."""
    steps = []
    for level in levels[:-1]:
        start = at - at % FANOUT
        steps.append(",".join("*" if start + i == at else digest for i, digest in enumerate(level[start:start + FANOUT])))
        at //= FANOUT
    return "".join(step + "/" for step in steps)


def fold(digest: str, proof: str) -> str:
    """The root that a row's digest and its proof lead to."""
    for step in proof.split("/")[:-1]:
        digest = sha256(step.replace("*", digest).replace(",", ""))
    return digest
