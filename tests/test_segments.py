import random

from tagloom.operators import segments


def test_long_lists_are_cut_and_joined(spark):
    rng = random.Random(4)
    names = ["", "a", "ab", "abcd", "abce", "é", "éa", "東京", "zz", " x"]
    counts = [(k, n, rng.choice([1, 3, 25])) for k in ("hot", "warm") for n in names] + [("cold", "b", 1), ("nameless", "", 12)]
    df = spark.createDataFrame(counts, "hashtag string, user_name string, n_uses long").repartition(5)
    cut = segments.segmented(df, "hashtag", "user_name", 10).cache()
    want = {k: [n for n in sorted(names + ["b"], key=str.encode) for c in counts if c[:2] == (k, n) for _ in range(c[2])]
            for k in ("hot", "warm", "cold", "nameless")}
    assert all(len(r.items) == r.n_items <= 10 for r in cut.collect())
    assert cut.where("hashtag = 'hot'").count() > 3
    whole = {r.hashtag: (r.n_uses, r.user_names) for r in segments.joined(cut, "hashtag", "user_names").collect()}
    assert whole == {k: (len(items), items) for k, items in want.items()}
    shown = {}
    for r in segments.positions(cut, "hashtag", item="user_name").orderBy("position").collect():
        shown.setdefault(r.hashtag, []).append((r.position, r.user_name))
    assert shown == {k: list(enumerate(n for n in items if n)) for k, items in want.items() if any(items)}


def test_no_lists(spark):
    df = spark.createDataFrame([], "user_id string, hashtag string, n_uses long")
    assert segments.joined(segments.segmented(df, "user_id", "hashtag"), "user_id", "hashtags").count() == 0
