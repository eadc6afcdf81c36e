import random

from tagloom.llm import simhash


def brute_force(rows, distance=4):
    marks = {i: simhash.fingerprint(t, 4) & (2**64 - 1) for i, t in rows}
    root = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= distance:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(6):
        words = [f"w{rng.randrange(500)}" for _ in range(400)]
        for _ in range(5):
            words = list(words)
            words[rng.randrange(400)] = "edit"
            texts.append(" ".join(words))
    texts += ["", None, " \n ", "one", "One", "one two three", texts[0]]
    rows = list(enumerate(texts))
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == brute_force(rows)


def test_links_cover_every_distance(spark):
    rng = random.Random(9)
    marks = set()
    for _ in range(40):
        base = rng.getrandbits(64)
        marks |= {base, base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7)))}
    signed = [m - 2**64 if m >> 63 else m for m in marks]
    links = simhash.fingerprint_links(spark.createDataFrame([(m,) for m in signed], "fingerprint long"), 4)
    found = {frozenset((r.src, r.dst)) for r in links.collect()}
    near = {frozenset((a, b)) for a in signed for b in signed
            if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert found == near and near


def test_fingerprint_rules():
    whole = simhash.fingerprint("a b c", 4)
    assert whole & (2**64 - 1) == simhash.xxhash.xxh64_intdigest("a b c", 42)
    assert simhash.fingerprint("\x0bA\tb  c\n", 4) == whole
    assert simhash.fingerprint("É", 4) != simhash.fingerprint("é", 4)
    assert simhash.fingerprint(" ", 4) != 0


def test_one_document_of_each_group_stays(spark):
    rows = [(7, "x y z", 1), (3, "x y z", 2), (3, "x y z", 3), (None, "x y z", 4), (9, "other words here now", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fingerprint for r in kept.collect()) == [2, 3, 4, 5]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
