import hashlib
import random

import numpy as np

from tagloom.llm import winnowing as wn


def runs_of(text):
    """All (hash, position) pairs, each run hashed on its own."""
    return [(int(wn.select_hashes(text[i:i + wn.GRAM])[0][0]), i) for i in range(len(text) - wn.GRAM + 1)]


def brute_force(text):
    runs, kept = runs_of(text), set()
    for i in range(max(len(runs) - wn.WINDOW, 0) + 1):
        kept.add(min(runs[i:i + wn.WINDOW], key=lambda r: (r[0], -r[1])))
    return sorted(kept, key=lambda r: r[1])


def test_selection_matches_brute_force(monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab é😀") for _ in range(n)) for n in (16, 17, 30, 47, 48, 49, 500)] + ["a" * 200]
    for pieces in (1 << 20, 50):
        monkeypatch.setattr(wn, "RUNS_AT_ONCE", pieces)
        for text in texts:
            assert wn.read_fingerprint(wn.write_fingerprint(*wn.select_hashes(text))) == brute_force(text)


def test_shared_passage_is_found():
    rng = random.Random(7)
    word = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    shared = word(wn.GRAM + wn.WINDOW - 1)
    for _ in range(50):
        a, b = (set(wn.select_hashes(word(rng.randrange(90)) + shared + word(rng.randrange(90)))[0].tolist()) for _ in "ab")
        assert a & b


def test_edited_texts_and_neighbours(spark):
    rng = random.Random(8)
    rows = [(i * 7, " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(200)))) for i in range(60)]
    rows += [(1000, None), (1001, ""), (1002, "ab"), (1003, "a" * 9), (1003, "b" * 9), (None, "no id " * 9), (1010, rows[5][1]), (1011, rows[5][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "part")
    got = sorted(wn.fingerprint_edits(df, "doc_id", "part").collect(), key=repr)
    order = sorted(((i, t or "") for i, t in rows), key=lambda r: (-1 if r[0] is None else r[0], r[1]))
    expected = []
    for k, (i, text) in enumerate(order):
        n = len(text) // 4
        edited = text[:len(text) - n] + order[(k + 1) % len(order)][1][:n]
        expected.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                         wn.write_fingerprint(*wn.select_hashes(text))))
    assert sorted((tuple(r)[:4] for r in got), key=repr) == sorted(expected, key=repr)
    near = {r.doc_id: (r.near_edited, r.near_next) for r in got}
    assert near[1010][1] == 1.0 and near[1000] == (1.0, 1.0)
    assert np.mean([e for e, _ in near.values()]) > 0.4


def test_single_and_no_documents(spark):
    df = spark.createDataFrame([(1, "abcdefgh")], "doc_id long, text string")
    assert wn.fingerprint_edits(df, "doc_id", "text").first().edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest()
    assert wn.fingerprint_edits(df.limit(0), "doc_id", "text").count() == 0
