"""Packing of tokenized documents into training sequences of one length.

Attention over a piece of n tokens costs a linear and a quadratic part, so
sequences of equal length can differ widely in cost. Pieces are dealt out in
descending order, each to the sequence that costs least so far among those with
room for it.

Every task packs the documents that it reads, in blocks of about a thousand
sequences, so no text and no token is shuffled and memory is bounded by a block
and the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tagloom.llm.byte_pairs import WORDS, Vocabulary

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
END = b"\0\0\0\0"
ID_BYTES = 4
ROWS_AT_ONCE = 4096


class Encoder:
    """Token ids as bytes, as the ``tokenizers`` library gives them. ``tiktoken`` finds
    the same ids faster, but refuses texts with very long runs of white space."""

    def __init__(self, content: str):
        vocabulary = Vocabulary(content)
        self.fast = tiktoken.Encoding(
            "file", pat_str=WORDS, mergeable_ranks=vocabulary.token_bytes(), special_tokens=vocabulary.special)
        self.library = Tokenizer.from_str(content)

    def encode(self, text: str | None) -> bytes:
        """All ids of a text (null: none), then the end id 0."""
        try:
            ids = self.fast.encode_to_numpy(text or "", allowed_special="all", disallowed_special=())
        except ValueError:
            ids = np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return ids.astype("<u4", copy=False).tobytes() + END


@lru_cache(maxsize=1)
def encoder(content: str) -> Encoder:
    """The process's encoder, which it keeps from one task to the next."""
    return Encoder(content)


def pack_documents(
    docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str,
    max_tokens: int = 1024, sequences_at_once: int = 1024,
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    ``ids`` are the piece's ids as little-endian unsigned 32-bit numbers; the
    pieces of a ``sequence_id`` joined by ``offset`` are the sequence. ``start``
    counts the document's ids before the piece, ``offset`` the ids before it in
    its sequence; ``doc_tokens`` includes the end id.
    Every id of every document is in exactly one piece. Null and empty texts are
    their end id alone; null ids and repeated rows are packed like others. A special
    token's string in a text is that token. Other columns are not read.

    A document is cut at multiples of ``max_tokens``; of the rest, only pieces
    that fit nowhere whole are cut. All sequences are full but the last few of
    a task, whose lengths are powers of two. ``sequence_id`` is unique, not dense.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).encode
        packer = Packer(max_tokens, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                packer.add(doc_id, encode(text))
                if packer.waiting >= sequences_at_once * max_tokens:
                    packer.fill_sequences()
                if len(packer.placed) >= sequences_at_once:
                    yield from packer.take()
        packer.fill_sequences()
        packer.finish()
        yield from packer.take()

    return docs.select(id_col, text_col).mapInArrow(pack, SCHEMA)


def attention_cost(length):
    """Cost of a piece, in units of the work a token needs outside attention:
    attention over 1024 tokens is about as much again."""
    return length + length * length / 1024


class Packer:
    """Deals pieces out to sequences. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, max_tokens: int, first_sequence: int):
        self.max_tokens, self.next_sequence = max_tokens, first_sequence
        self.pieces: list[tuple] = []
        self.waiting = 0
        self.placed: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total, size = len(ids) // ID_BYTES, self.max_tokens
        for start in range(0, total - size + 1, size):
            self._place((doc_id, start, ids[start * ID_BYTES:(start + size) * ID_BYTES], total), self.next_sequence, 0)
            self.next_sequence += 1
        if rest := total % size:
            self.pieces.append((doc_id, total - rest, ids[(total - rest) * ID_BYTES:], total))
            self.waiting += rest

    def fill_sequences(self) -> None:
        """Packs the waiting pieces into full sequences; less than one stays."""
        n = self.waiting // self.max_tokens
        room, cost = np.full(n, self.max_tokens), np.zeros(n)
        cut = []
        for piece in sorted(self.pieces, key=lambda p: -len(p[2])):
            length = len(piece[2]) // ID_BYTES
            best = int(np.where(room >= length, cost, np.inf).argmin()) if n else 0
            if n and room[best] >= length:
                self._put(piece, best, room, cost)
            else:
                cut.append(piece)
        left = []
        gaps = list(np.nonzero(room)[0][np.argsort(-room[room > 0], kind="stable")])
        for piece in cut:
            while piece and gaps:
                head, piece = _cut(piece, int(room[gaps[0]]))
                self._put(head, gaps[0], room, cost)
                if not room[gaps[0]]:
                    gaps.pop(0)
            if piece:
                left.append(piece)
        self.next_sequence += n
        self.pieces, self.waiting = left, sum(len(p[2]) // ID_BYTES for p in left)

    def finish(self) -> None:
        """Packs what is left into sequences whose lengths are powers of two."""
        while self.waiting:
            size = 1 << (self.waiting.bit_length() - 1)
            self.waiting -= size
            offset = 0
            while offset < size:
                head, tail = _cut(self.pieces.pop(), size - offset)
                self._place(head, self.next_sequence, offset)
                offset += len(head[2]) // ID_BYTES
                if tail:
                    self.pieces.append(tail)
            self.next_sequence += 1

    def take(self) -> Iterator[pa.RecordBatch]:
        placed, self.placed = self.placed, []
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
        for i in range(0, len(placed), ROWS_AT_ONCE):
            columns = zip(*placed[i:i + ROWS_AT_ONCE])
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    def _put(self, piece: tuple, at: int, room: np.ndarray, cost: np.ndarray) -> None:
        length = len(piece[2]) // ID_BYTES
        self._place(piece, self.next_sequence + int(at), self.max_tokens - int(room[at]))
        room[at] -= length
        cost[at] += attention_cost(length)

    def _place(self, piece: tuple, sequence: int, offset: int) -> None:
        doc_id, start, ids, total = piece
        self.placed.append((doc_id, start, len(ids) // ID_BYTES, ids, total, sequence, offset))


def _cut(piece: tuple, length: int) -> tuple[tuple, tuple | None]:
    doc_id, start, ids, total = piece
    head = (doc_id, start, ids[:length * ID_BYTES], total)
    rest = ids[length * ID_BYTES:]
    return head, (doc_id, start + length, rest, total) if rest else None
