"""Log-probabilities of texts under a backoff automaton learned from the corpus.

The automaton's states are the root and the words and word pairs of the training
texts. A text is read from left to right, from the state of a text's end. In a state,
each word that was seen after it has an arc of its own. Any other word takes the
state's failure arc, to the state with one word less, and is tried again there; the
root has an arc for every word by its frequency, and one that unknown words share.
After a word, the state is the longest one that the text read so far ends with.

The automaton grows with the corpus and is never held in one place. Documents are
read once into blocks of bounded size. Each block asks for the counts of just the
words, pairs and triples that it holds, and its texts are read with the part of the
automaton that those make up. Counts are summed for ranges of hashes, whose number is
that of a shuffle's partitions; a block sends one row to each range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.session import stored

END = b"\n"  # cannot be a word
STAY = 0.5  # the weight of a state's own arcs; the rest goes by its failure arc
BLOCK_BYTES = 6 << 20
WORD_BITS = 63
SPARE_BITS = 12  # of the hash of a pair or triple, beyond those that number them all
BLOCKS = "block bigint, n_tokens bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<int>, words binary, hashes binary"
COUNTS = "part bigint, block bigint, word_keys binary, words_seen binary, keys binary, seen binary"
OTHERS = "part bigint, block bigint, words binary, ngrams binary, n_distinct bigint, n_train bigint"
SCORES = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def to_bytes(numbers: np.ndarray) -> bytes:
    """The numbers, compressed, with all their first bytes before all their second ones,
    which takes little room where most are small."""
    if not len(numbers):
        return b""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    if not data:
        return np.empty(0, kind)
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def keys_to_bytes(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return to_bytes(np.diff(keys, prepend=np.uint64(0)))


def keys_from_bytes(data: bytes) -> np.ndarray:
    return np.cumsum(from_bytes(data, np.uint64), dtype=np.uint64)


class Block:
    """The words, pairs and triples of some documents, with what training texts among
    them count. Words are numbers; number 0 is the end of a text."""

    def __init__(self, row: dict, key_bits: int):
        self.row = row
        self.lengths = np.array(row["lengths"], dtype=np.int64)
        self.words = from_bytes(row["words"], np.int32).astype(np.int64)
        hashes = from_bytes(row["hashes"], np.uint64)
        size = len(hashes)
        training = np.repeat(~np.array(row["held_out"], dtype=bool), self.lengths)
        # A text begins after the end of another, and remembers no word before that.
        self.first = np.cumsum(self.lengths) - self.lengths
        pair_of = np.concatenate([[0], self.words[:-1]]) * size + self.words
        pairs, self.pairs = np.unique(pair_of, return_inverse=True)
        self.before = np.concatenate([[-1], self.pairs[:-1]])
        self.before[self.first] = -1
        triples, self.triples = np.unique(self.before * size + self.words, return_inverse=True)
        self.triples -= (triples < 0).sum()  # a text's first word ends no triple; those come first
        triples = triples[triples >= 0]
        self.context = np.concatenate([[0], self.words[:-1]])

        first, second = hashes[pairs // size], hashes[pairs % size]
        of_pairs = _mix(first, second)
        of_triples = _mix(of_pairs[triples // size], hashes[triples % size])
        shift = np.uint64(64 - key_bits)
        self.word_keys, self.keys = hashes >> np.uint64(64 - WORD_BITS), np.concatenate([of_pairs, of_triples]) >> shift
        self.n_pairs = len(pairs)
        self.word_order, self.order = np.argsort(self.word_keys), np.argsort(self.keys)
        self.word_counts = np.bincount(self.words[training], minlength=size)
        inner = training & (self.triples >= 0)
        self.counts = np.concatenate([
            np.bincount(self.pairs[training], minlength=len(pairs)), np.bincount(self.triples[inner], minlength=len(triples))])

    def learn(self, words: np.ndarray, ngrams: np.ndarray) -> None:
        """Adds what other blocks count, in the order of the keys."""
        self.word_counts[self.word_order] += words
        self.counts[self.order] += ngrams

    def scores(self, n_train: int, n_distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each document: known tokens, score by words alone, score.

        The state before a word depends on the two words before it alone, so the arcs of
        all places in all texts are found together and then added up along each text.
        """
        pair_counts, triple_counts = self.counts[:self.n_pairs], self.counts[self.n_pairs:]
        known = self.word_counts[self.words]
        root = (known + 1) / (n_train + n_distinct + 1)
        arc = _through_state(pair_counts[self.pairs], self.word_counts[self.context], root)
        inner = self.triples >= 0
        arc[inner] = _through_state(triple_counts[self.triples[inner]], pair_counts[self.before[inner]], arc[inner])
        total = lambda values: np.add.reduceat(values, self.first)
        return total((known > 0).astype(np.int64)), total(np.log10(root)), total(np.log10(arc))


def _through_state(followed: np.ndarray, visits: np.ndarray, by_failure: np.ndarray) -> np.ndarray:
    """Probabilities of words in a state that was visited so often and followed by the
    word so often, given those at the end of its failure arc. One never visited is no
    state, and the text is in the next shorter one."""
    return np.where(visits > 0, STAY * followed / np.maximum(visits, 1) + (1 - STAY) * by_failure, by_failure)


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def score_texts(docs: DataFrame, id_col: str, text_col: str, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with its log10 probability.

    The model learns from all documents where ``held_out`` is not true. Letters
    A-Z are lowered; tokens are runs without ASCII white space and one end per
    text, also of empty and null ones. ``n_known`` tokens occur in training
    texts, which have ``train_tokens`` in all. ``base_score`` is that of word
    frequencies with one added to each count; ``score`` that of the automaton, where
    half of a state's weight goes to the words seen after it and half to its failure
    arc. Repeated rows and null ids count and are scored like others. Other columns are
    not read.

    Words are known by 63-bit hashes. Hashes of pairs and triples are as long as
    the corpus needs for one in 4,096 unseen ones to be taken for a seen one.
    Memory is bounded by a block of ``block_bytes`` of text, or by the longest text,
    and by the counts of one range; twice as many ranges as
    ``spark.sql.shuffle.partitions`` share them all.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _read_blocks(batches, block_bytes)

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col), F.coalesce(held_out, F.lit(False)))
    blocks = stored(rows.mapInArrow(read, BLOCKS), "word-blocks")
    n_parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    key_bits = min(WORD_BITS, math.ceil(math.log2(2 * n_tokens + 2)) + SPARE_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = Block(row, key_bits)
            words = _in_ranges(own.word_keys[own.word_order], own.word_counts[own.word_order], WORD_BITS, n_parts)
            ngrams = _in_ranges(own.keys[own.order], own.counts[own.order], key_bits, n_parts)
            parts = [(part, row["block"], *w, *n) for part, (w, n) in enumerate(zip(words, ngrams)) if w[0] or n[0]]
            yield _batch(COUNTS, list(zip(*parts)))

    others = stored(blocks.mapInArrow(count, COUNTS).groupBy("part").applyInArrow(_add_up, OTHERS), "word-counts")
    n_distinct, n_train = others.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_distinct", "n_train")]).first()

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = block.to_pylist()
        own, answers = Block(row, key_bits), answers.sort_by("part")
        own.learn(*[np.concatenate([from_bytes(a, np.int64) for a in answers[c].to_pylist()]) for c in ("words", "ngrams")])
        known, base, chance = own.scores(n_train, n_distinct)
        columns = [row["doc_ids"], row["held_out"], own.lengths, known, np.full(len(known), n_train), base, chance]
        return pa.Table.from_batches([_batch(SCORES, columns)])

    answers = others.where("block IS NOT NULL").select("block", "part", "words", "ngrams")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)


def _in_ranges(keys: np.ndarray, counts: np.ndarray, bits: int, n_parts: int) -> Iterator[tuple[bytes, bytes]]:
    """Sorted keys and their counts, cut at equal steps of the key."""
    edges = np.searchsorted(keys, np.array([(i << bits) // n_parts for i in range(1, n_parts)], np.uint64)).tolist()
    for start, end in zip([0, *edges], [*edges, len(keys)]):
        yield keys_to_bytes(keys[start:end]), to_bytes(counts[start:end])


def _read_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    doc_ids, held, lengths, words, numbers, size = [], [], [], [], {END: 0}, 0

    def block() -> pa.RecordBatch:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), dtype=np.uint64, count=len(numbers))
        return _batch(BLOCKS, [[number], [sum(lengths)], [doc_ids], [held], [lengths], [to_bytes(np.concatenate(words))], [to_bytes(hashes)]])

    for batch in batches:
        for doc_id, text, is_held in zip(*(c.to_pylist() for c in batch.columns)):
            data = (text or "").encode("utf-8", "surrogatepass").lower()
            tokens = np.array([numbers.setdefault(w, len(numbers)) for w in data.split()] + [0], dtype=np.int32)
            doc_ids.append(doc_id)
            held.append(is_held)
            lengths.append(len(tokens))
            words.append(tokens)
            size += len(data)
            if size >= block_bytes:
                yield block()
                number += 1
                doc_ids, held, lengths, words, numbers, size = [], [], [], [], {END: 0}, 0
    if doc_ids:
        yield block()


def _add_up(part: pa.Table) -> pa.Table:
    """Sums the counts of one range of keys over all blocks, and tells each block what the
    others count. One row without a block has the sums over words."""
    words, totals = _counts_of_others(part["word_keys"], part["words_seen"])
    ngrams, _ = _counts_of_others(part["keys"], part["seen"])
    size, number = len(words), part["part"][0].as_py()
    columns = [
        [number] * (size + 1), [*part["block"].to_pylist(), None], [*words, None], [*ngrams, None],
        [None] * size + [int((totals > 0).sum())], [None] * size + [int(totals.sum())],
    ]
    return pa.Table.from_batches([_batch(OTHERS, columns)])


def _counts_of_others(keys: pa.ChunkedArray, seen: pa.ChunkedArray) -> tuple[list[bytes], np.ndarray]:
    """For each row the counts of its keys in all other rows, and the count of each key in all."""
    keys = [keys_from_bytes(k) for k in keys.to_pylist()]
    seen = [from_bytes(c, np.int64) for c in seen.to_pylist()]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    own = np.concatenate(seen)
    totals = np.bincount(at, weights=own, minlength=len(distinct)).astype(np.int64)
    others = totals[at] - own
    ends = np.cumsum([len(k) for k in keys])
    return [to_bytes(others[end - len(k):end]) for k, end in zip(keys, ends)], totals


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


ARROW = {
    "bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_()), "array<int>": pa.list_(pa.int32()),
}


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    return pa.record_batch([pa.array(c, ARROW[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])
