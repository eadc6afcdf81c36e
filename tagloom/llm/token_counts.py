"""Numbers of tokens, counted without making any.

A text has as many tokens as its words have bytes, less the merges that a
byte-pair vocabulary makes in them. For each word a heap holds the adjacent pairs
that can merge; the one first in the vocabulary's order is taken, its right half
leaves a linked list of symbols, and the pairs with its new neighbours join the heap.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagloom.llm.byte_pairs import WORDS, Vocabulary

KNOWN_WORDS = 500_000
POSITION_BITS = 32
LAST_POSITION = (1 << POSITION_BITS) - 1
# Characters that this process and the tokenizers library put in the same classes,
# whatever the versions of their Unicode tables: all common scripts and signs.
SETTLED = re.compile("[\0-\u0557\u2000-\u2080\u20a0-\ua7cd]*")


# Between two visible characters a single space always begins a word.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


class Known(dict):
    """Results of a function of a string, worked out on demand; emptied when full."""

    def __init__(self, work_out: Callable[[str], int]):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, text: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        result = self[text] = self.work_out(text)
        return result


class MergeCounter:
    """Counts tokens by one vocabulary and remembers the words it has met."""

    def __init__(self, content: str):
        vocabulary = Vocabulary(content)
        self.byte_ids = vocabulary.byte_ids()
        # The place in the order of merges is known by the pair, and the new symbol by the place.
        self.order = {(a << 32) | b: place for place, (a, b, _) in enumerate(vocabulary.merges)}
        self.merged = [new for _, _, new in vocabulary.merges]
        self.cut = regex.compile(WORDS)
        self.library_cut = Tokenizer.from_str(content).pre_tokenizer
        self.special = re.compile("|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) or r"(?!)")
        self.words = Known(self.count_word)
        self.after_space = Known(lambda text: self.count_words(" " + text))

    def count_text(self, text: str | None) -> int:
        parts = self.special.split(text or "")
        return len(parts) - 1 + sum(map(self.count_part, parts))

    def count_part(self, text: str) -> int:
        first, *others = WORD_GAP.split(text)
        return self.count_words(first) + sum(map(self.after_space.__getitem__, others))

    def count_words(self, text: str) -> int:
        words = self.split(text)
        return self.count_word(words[0]) if len(words) == 1 else sum(map(self.words.__getitem__, words))

    def split(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return self.cut.findall(text)
        return [text[start:end] for _, (start, end) in self.library_cut.pre_tokenize_str(text)]

    def count_word(self, word: str) -> int:
        symbols = [self.byte_ids[byte] for byte in word.encode("utf-8", "surrogatepass")]
        size = len(symbols)
        following, before = list(range(1, size + 1)), list(range(-1, size - 1))
        place_of, merged = self.order.get, self.merged
        heap = []
        for at in range(size - 1):
            place = place_of((symbols[at] << 32) | symbols[at + 1])
            if place is not None:
                heap.append((place << POSITION_BITS) | at)
        heapify(heap)
        merges = 0
        while heap:
            entry = heappop(heap)
            place, at = entry >> POSITION_BITS, entry & LAST_POSITION
            right = following[at]
            # An entry is out of date once either symbol has merged with another.
            if right >= size or symbols[at] < 0 or place_of((symbols[at] << 32) | symbols[right]) != place:
                continue
            merges += 1
            new = symbols[at] = merged[place]
            symbols[right] = -1
            right = following[at] = following[right]
            if right < size:
                before[right] = at
                place = place_of((new << 32) | symbols[right])
                if place is not None:
                    heappush(heap, (place << POSITION_BITS) | at)
            left = before[at]
            if left >= 0:
                place = place_of((symbols[left] << 32) | new)
                if place is not None:
                    heappush(heap, (place << POSITION_BITS) | left)
        return size - merges


@lru_cache(maxsize=1)
def merge_counter(content: str) -> MergeCounter:
    """The words known to this process, which it keeps from one task to the next."""
    return MergeCounter(content)


def count_tokens(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text, as the tokenizers library gives them
    for ``tokenizer_file`` without added ones. A special token's string in a text is
    one token. Null and empty texts have none.

    Texts stay where they are read. A task holds one batch of texts, up to a
    million words with their counts, and about 200 bytes for each byte of a word
    while that is counted.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(merge_counter(content).count_text).astype("int64")

    return count(F.coalesce(text, F.lit("")))
