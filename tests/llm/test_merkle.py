import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tagloom.llm import merkle

SCHEMA = "root string, id long, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over ``nodes`` and the siblings of each, level by level."""
    siblings, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, spot in enumerate(spots):
            first = spot - spot % 3
            siblings[i] += [d for j, d in enumerate(nodes[first:first + 3]) if first + j != spot]
            spots[i] = spot // 3
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def brute_force(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((leaf(r), r[1]) for r in groups[s]) for s in order}
    trees = {s: sorted(t, key=lambda n: (n[1] is not None, n[1] or 0, n[0])) for s, t in trees.items()}
    climbed = {s: climb([n[0] for n in t]) for s, t in trees.items()}
    root, above = climb([climbed[s][0] for s in order])
    return sorted(
        repr((doc_id, own, climbed[s][0], root, "".join(climbed[s][1][i] + above[k])))
        for k, s in enumerate(order) for i, (own, doc_id) in enumerate(trees[s])
    )


def check(spark, rows, block_levels):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.prove_rows(docs, "root", "id", ["root", "id", "text"], {"text": F.replace("text", F.lit("\n"))}, block_levels)
    got = found.collect()
    assert sorted(repr((r.id, r.leaf, r.subroot, r.root, r.proof.translate(str.maketrans("", "", "*,/")))) for r in got) == brute_force(rows)
    broken = {leaf(row) for row in rows if "\n" in (row[2] or "")}
    assert all((r.folded_root != r.root) == (r.leaf in broken) for r in got)


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_roots_and_proofs_match_brute_force(spark, block_levels):
    rng = random.Random(2)
    # Sizes around powers of three, where the last subtrees are uneven.
    sizes = {"web": 100, "b": 1, "é": 9, "c": 10, "d": 27, "e": 28, None: 4, "": 2}
    rows = [(s, i, rng.choice(["x", "é\n", "", None, "-", "1:1"])) for s, n in sizes.items() for i in rng.sample(range(1_000), n)]
    check(spark, rows + [("web", None, "a"), ("web", None, "b"), ("web", 7, "twice"), ("web", 7, "twice")], block_levels)


def test_one_row_and_none(spark):
    check(spark, [("a", 1, "x")], 7)
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle.prove_rows(empty, "root", "id", ["text"], {}).count() == 0
