"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters has a rolling hash, and of every ``WINDOW``
runs in a row the one with the least hash is kept, the rightmost of equals. Two
texts that share a passage of ``GRAM + WINDOW - 1`` characters therefore keep at
least one hash in common, and its positions tell where they match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 16, 32
BASE = 0x9E3779B97F4A7C15
RUNS_AT_ONCE = 1 << 20
SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def select_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept 32-bit hashes and their positions, in order of position.

    A text shorter than a run is one run, filled up with zeros; an empty text
    has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    if len(codes) < GRAM:
        codes = np.concatenate([codes, np.zeros(GRAM - len(codes), np.uint64)])
    hashes, places = [], []
    n_runs = len(codes) - GRAM + 1
    for start in range(0, max(n_runs - WINDOW, 0) + 1, RUNS_AT_ONCE):
        stop = min(start + RUNS_AT_ONCE + WINDOW - 1, n_runs)
        runs = _rolling(codes[start:stop + GRAM - 1])
        # Hash above, inverted position below: the least key is the least hash,
        # and of equal ones the rightmost.
        position = np.arange(len(runs), dtype=np.uint64)
        key = (runs & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - position)
        least = np.unique(_window_minimum(key))
        hashes.append((least >> np.uint64(32)).astype(np.uint32))
        places.append(start + 0xFFFFFFFF - (least & np.uint64(0xFFFFFFFF)).astype(np.int64))
    place, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first], place


def _rolling(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all runs, by doubling the length, with mixed bits."""
    value, length, factor = codes, 1, BASE
    while length < GRAM:
        value = value[:-length] * np.uint64(factor) + value[length:]
        length, factor = 2 * length, factor * factor % (1 << 64)
    value = value ^ (value >> np.uint64(29))
    return value * np.uint64(0xBF58476D1CE4E5B9)


def _window_minimum(key: np.ndarray) -> np.ndarray:
    width, target = 1, min(WINDOW, len(key))
    while width < target:
        step = min(width, target - width)
        key = np.minimum(key[:-step], key[step:])
        width += step
    return key


def write_fingerprint(hashes: np.ndarray, places: np.ndarray) -> str:
    """Twelve hexadecimal digits for each kept hash: eight of the hash and four
    of its distance from the one before, which is at most ``WINDOW``."""
    packed = np.zeros((len(hashes), 6), np.uint8)
    packed[:, :4] = hashes.astype(">u4").view(np.uint8).reshape(-1, 4)
    packed[:, 4:] = np.diff(places, prepend=0).astype(">u2").view(np.uint8).reshape(-1, 2)
    return packed.tobytes().hex()


def read_fingerprint(fingerprint: str) -> list[tuple[int, int]]:
    """The kept ``(hash, position)`` pairs of a written fingerprint."""
    packed = np.frombuffer(bytes.fromhex(fingerprint), np.uint8).reshape(-1, 6)
    hashes, steps = packed[:, :4].copy().view(">u4").ravel(), packed[:, 4:].copy().view(">u2").ravel()
    return list(zip(hashes.tolist(), np.cumsum(steps, dtype=np.int64).tolist()))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all hashes of two texts; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def fingerprint_edits(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its fingerprint, that of an edited text, and how
    like they are.

    The edited text has the last quarter of the characters (rounded down)
    replaced by the first as many of the next document in ascending id, or by
    all of it where it is shorter; the first document follows the last.
    ``near_next`` is the likeness to that next document. A null text counts as
    empty. Rows without an id come first, and rows that repeat an id follow each
    other by text. Other columns are not read.

    Neighbours meet by one sort: documents are dealt into ranges of ids, and the
    first row of each range is also sent to the end of the range before it. Each
    task then reads its ranges in order and holds two texts at a time.
    """
    rows = docs.select(
        F.coalesce(F.col(id_col), F.lit(-(1 << 63))).cast("bigint").alias("key"),
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    n_ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sorted(set(rows.agg(F.percentile_approx("key", steps, 20 * n_ranges)).first()[0] or []))
    part = _range_of(F.col("key"), cuts)
    heads = sorted(tuple(r) for r in rows.groupBy(part.alias("part")).agg(F.min("key")).collect())
    before = {key: heads[i - 1][0] for i, (_, key) in enumerate(heads)}
    if not heads:
        return docs.sparkSession.createDataFrame([], SCHEMA)
    guest = _lookup(F.col("key"), before)
    places = F.array(F.struct(part.alias("part"), F.lit(0).alias("guest")), F.struct(guest.alias("part"), F.lit(1).alias("guest")))
    dealt = (
        rows.select("*", F.explode(F.filter(places, lambda p: p["part"].isNotNull())).alias("at"))
        .repartition(F.col("at.part"))
        .sortWithinPartitions("at.part", "at.guest", "key", "text")
        .select("doc_id", "text", "at.part", "at.guest")
    )
    return dealt.mapInArrow(_compare_neighbours, SCHEMA)


def _range_of(key: Column, cuts: list[int]) -> Column:
    return F.size(F.filter(_constant(cuts), lambda cut: cut <= key))


def _lookup(key: Column, values: dict[int, int]) -> Column:
    place = F.array_position(_constant(list(values)), key)
    return F.when(place > 0, F.get(_constant(list(values.values())), (place - 1).cast("int")).cast("int"))


def _constant(values: list[int]) -> Column:
    return F.filter(F.split(F.lit(",".join(map(str, values))), ",").cast("array<string>"), lambda x: x != "").cast("array<bigint>")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    last = None
    for batch in batches:
        out = []
        for doc_id, text, part, guest in zip(*(c.to_pylist() for c in batch.columns)):
            row = (doc_id, text, part, guest, select_hashes(text))
            # A range's own rows are followed by its guests, of which the first is next to the last own row.
            if last and last[2] == part and not last[3]:
                out.append(_compare(last, row))
            last = row
        columns = list(zip(*out)) or [[]] * len(names)
        types = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def _compare(row: tuple, following: tuple) -> tuple:
    doc_id, text, _, _, (hashes, places) = row
    replaced = len(text) // 4
    edited = text[:len(text) - replaced] + following[1][:replaced]
    edited_hashes, edited_places = select_hashes(edited)
    return (
        doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        write_fingerprint(hashes, places), write_fingerprint(edited_hashes, edited_places),
        likeness(hashes, edited_hashes), likeness(hashes, following[4][0]),
    )
