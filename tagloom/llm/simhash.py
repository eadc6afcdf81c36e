"""Near-duplicate groups of documents by SimHash fingerprints.

The fingerprint of a text has one bit per position of a 64-bit hash: the bit
most of its word shingles have there. Texts whose fingerprints differ in few
bits are near copies. Linked fingerprints are found by meeting in the middle:
two fingerprints at most ``d`` bits apart have a common variant within ``d/2``
bits of both, so each fingerprint is sent to all its variants and those that
meet at one are linked to the least of them. No pairs are formed, whatever the
size of a group of copies.

A fingerprint has 2081 variants within two bits, so a cheaper exact test comes
first. The 64 bits are cut into three parts; of ``d`` differing bits, at most
two thirds fall into the two parts that hold the fewest. Fingerprints that
share no near variant of any two parts have no partner and skip the full ball.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tagloom.operators.components import connected_components
from tagloom.session import shared_dir

SEED = 42
PARTS = (range(0, 21), range(21, 42), range(42, 64))
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 where it has no words.

    Letters A-Z are lowered; words are runs without ASCII white space. A text
    with fewer words than a shingle is one shingle. Repeated shingles count as
    often as they occur, and a bit is set if more than half of them have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle_words, 0) + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, last, SHINGLES_AT_ONCE):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
             for i in range(start, min(start + SHINGLES_AT_ONCE, last))),
            dtype=np.uint64,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > last, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batches(text)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 4, max_distance: int = 4,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long), ``component_id``.

    ``component_id`` is the least document id that can be reached over
    fingerprints at most ``max_distance`` (an even number) bits apart. A null
    text counts as empty; texts without words share fingerprint 0. Repeated
    rows stay repeated. Null ids never name a component: a group that has no
    other ids gets null. Columns besides the two named ones are not read.
    """
    if max_distance % 2 or not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be an even number from 0 to 16")
    shared_dir(docs.sparkSession)
    marked = docs.select(
        F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")
    ).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("fingerprint"), max_distance))
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    ).checkpoint()
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(src, dst)`` that connect every two of the distinct fingerprints
    at most ``max_distance`` bits apart, directly or through others such."""
    shared = max_distance * 2 // 3
    tests = []
    for dropped in PARTS:
        kept = [b for b in range(64) if b not in dropped]
        tests += [(_mask(kept), flips) for flips in _flips(kept, (shared + 1) // 2)]
    keep, flip = (_longs([t[i] for t in tests]) for i in (0, 1))
    probe = distinct.select("fingerprint", F.posexplode(flip).alias("i", "flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseAND(F.get(keep, F.col("i"))).bitwiseXOR(F.col("flip")).alias("variant")
    )
    meeting = W.partitionBy("variant")
    partnered = (
        probe.select("fingerprint", (F.min("fingerprint").over(meeting) != F.max("fingerprint").over(meeting)).alias("met"))
        .where("met").select("fingerprint").distinct().checkpoint()
    )
    ball = partnered.select("fingerprint", F.explode(_longs(_flips(range(64), max_distance // 2))).alias("flip"))
    meet = ball.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    return (
        meet.select(F.col("fingerprint").alias("src"), F.min("fingerprint").over(meeting).alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance)
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents without those that are near copies of one with a lesser id.

    All columns stay. Rows that repeat an id are one document and stay or go
    together; rows without an id always stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **settings)
    copies = groups.where(F.col("doc_id") > F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(copies, id_col, "left_anti").select(*docs.columns)


def _flips(bits, radius: int) -> list[int]:
    return [_mask(c) for n in range(radius + 1) for c in combinations(bits, n)]


def _mask(bits) -> int:
    """The bits as a signed 64-bit number."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _longs(values: list[int]) -> Column:
    """A constant array, written as text so that long lists stay quick to build."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
