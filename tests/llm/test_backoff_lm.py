import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagloom.llm import backoff_lm


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def brute_force(rows):
    """The automaton as tables of arcs, walked word by word."""
    seen = Counter()
    for _, text, held in rows:
        if not held:
            read = (None,)
            for w in tokens(text):
                for k in range(len(read) + 1):
                    seen[(*read[k:], w)] += 1
                read = (*read, w)[-2:]
    visits = Counter()
    for gram, n in seen.items():
        visits[gram[:-1]] += n
    n, v = visits[()], sum(1 for gram in seen if len(gram) == 1)

    def chance(state, w):
        if not state:
            return (seen[w,] + 1) / (n + v + 1)
        if not visits[state]:
            return chance(state[1:], w)
        return 0.5 * seen[(*state, w)] / visits[state] + 0.5 * chance(state[1:], w)

    out = []
    for i, text, held in rows:
        read, base, score = (None,), 0.0, 0.0
        for w in tokens(text):
            base += math.log10(chance((), w))
            score += math.log10(chance(read, w))
            read = (*read, w)[-2:]
        out.append((i, held, len(tokens(text)), sum(seen[w,] > 0 for w in tokens(text)), n, base, score))
    return out


def compare(spark, rows, block_bytes):
    df = spark.createDataFrame(rows, "doc_id long, text string, seen boolean").withColumn("block", F.lit("x"))
    found = backoff_lm.score_texts(df, "doc_id", "text", F.col("seen"), block_bytes).collect()
    order = lambda r: (repr(r[0]), r[2], r[6])
    assert len(found) == len(rows)
    for got, want in zip(sorted(map(tuple, found), key=order), sorted(brute_force(rows), key=order)):
        assert got[:5] == want[:5]
        assert got[5:] == pytest.approx(want[5:], abs=1e-9)


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_scores_match_brute_force(spark, block_bytes):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["The", "the", "É", "é", "a\tb", f"w{rng.randrange(60)}"]) for _ in range(rng.randrange(40))),
             i % 4 == 0) for i in range(80)]
    rows += [(90, None, False), (91, "", True), (None, "no id", False), (None, "no id", False), (92, "x y\x1cz", False), (93, "the " * 3000, True)]
    compare(spark, rows, block_bytes)


def test_nothing_to_learn_from(spark):
    compare(spark, [(1, "a b", True)], 100)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert backoff_lm.score_texts(empty, "doc_id", "text", F.lit(False)).count() == 0
