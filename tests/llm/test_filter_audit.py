import random
from collections import Counter
from itertools import permutations

import pytest

from tagloom.llm import filter_audit

FILTERS = ["a", "b", "c", "d"]


def brute_force(rows):
    """Applies every order to every document."""
    out = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        total = Counter()
        for order in permutations(range(4)):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1 + f]]
                before = [r for r in own if r not in left and r[1 + f]]
                alone = sum(1 for r in own if r[1 + f] and sum(map(bool, r[1:5])) == 1)
                left = [r for r in left if not r[1 + f]]
                total[f] += len(gone)
                out[part, "".join(FILTERS[i] for i in order), step] = [len(left), len(gone), len(before), alone, f, sum(bool(r[5]) for r in gone)]
        for (p, _, _), counts in out.items():
            if p == part:
                counts[4] = total[counts[4]]
    return {key: tuple(counts) for key, counts in out.items()}


def test_all_orders_match_brute_force(spark):
    rng = random.Random(8)
    flag = lambda share: rng.choices([True, False, None], [share, 0.9 - share, 0.1])[0]
    rows = [(rng.choice(["web", "web", "", None]), flag(0.3), flag(0.2), flag(0.5), False, flag(0.4), i) for i in range(300)]
    rows.append(("clean", None, False, False, False, True, 300))
    df = spark.createDataFrame(rows, "kept string, a boolean, b boolean, c boolean, d boolean, good boolean, id int")
    found = filter_audit.audit_filters(df, "kept", FILTERS, ("good",)).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley, r.good_removed) for r in found}
    assert len(got) == len(found)
    assert got == brute_force(rows)


def test_number_of_filters_and_empty_tables(spark):
    df = spark.createDataFrame([], "part string, a boolean")
    assert filter_audit.audit_filters(df, "part", ["a"]).count() == 0
    for filters in ([], list("abcdefgh")):
        with pytest.raises(ValueError):
            filter_audit.audit_filters(df, "part", filters)


def test_only_later_copies_are_repeats(spark):
    rows = [(1, "x"), (2, "x"), (2, "x"), (3, "y"), (3, "y"), (None, "x"), (None, "z"), (0, None), (5, None)]
    df = spark.createDataFrame(rows, "id long, text string")
    found = filter_audit.mark_repeats(df, "id", "text", "copy").collect()
    key = lambda r: repr(tuple(r))
    want = [(1, "x", False), (2, "x", True), (2, "x", True), (3, "y", False), (3, "y", False),
            (None, "x", False), (None, "z", False), (0, None, False), (5, None, True)]
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)


def test_words_are_separated_by_ascii_white_space(spark):
    texts = ["", " ", "a", " a\tb \x0b a\r\n", "a b a\x1c", "Word " * 5_000 + "end"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    words, different = filter_audit.word_counts(df["text"])
    assert [tuple(r) for r in df.select(words, different).collect()] == [(0, 0), (0, 0), (1, 1), (3, 2), (3, 3), (5_001, 2)]
