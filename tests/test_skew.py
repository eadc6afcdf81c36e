"""Results stay whole and exact when one user, one hashtag and one repeated
tweet each account for a third of the rows (all rows made up for the test)."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagloom.operators import aggregates as agg
from tagloom.operators import rankings as rk
from tagloom.operators import reports


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        day = dt.date(2020, 3, 1 + i % 21)
        if i % 3 == 0:
            rows.append(("dup", day, "en", "hot", "Hot Name", ["hot", "hot"]))
        else:
            user = f"u{rnd.randrange(400)}"
            tags = [f"t{rnd.randrange(300)}" for _ in range(rnd.randrange(4))]
            rows.append((str(i), day, rnd.choice(["en", "fr", "und", ""]), user, f"n{user}", tags))
    df = spark.createDataFrame(rows, "tweet_id string, day date, lang string, user_id string, user_name string, hashtags array<string>")
    return df.repartition(7), rows


def test_counts_under_skew(skewed):
    df, rows = skewed
    ua = {r["user_id"]: r["n_tweets"] for r in agg.user_activity(df).collect()}
    assert ua == dict(Counter(r[3] for r in rows))
    hc = {r["hashtag"]: r["n_uses"] for r in agg.hashtag_counts(agg.hashtag_occurrences(df)).collect()}
    assert hc == dict(Counter(t for r in rows for t in r[5]))
    hot = agg.hashtag_users(df).where(F.col("hashtag") == "hot").first()
    assert hot["n_uses"] == 2000 and len(hot["user_names"]) == 2000


def test_lists_and_rankings_under_skew(skewed):
    df, rows = skewed
    uh = {r["user_id"]: list(r["hashtags"]) for r in agg.user_hashtags(df).collect()}
    expected = defaultdict(list)
    for r in rows:
        expected[r[3]].extend(r[5])
    assert uh == {u: sorted(t) for u, t in expected.items() if t}
    top = rk.top_hashtags(agg.hashtag_counts(agg.hashtag_occurrences(df)), 5).orderBy("rank").first()
    assert (top["hashtag"], top["n_uses"]) == ("hot", 2000)


def test_duplicates_under_skew(skewed):
    df, rows = skewed
    rep = reports.duplicate_tweet_report(df).where(F.col("tweet_id") == "dup").first()
    assert rep["n_copies"] == 1000 and rep["n_days"] == len({r[1] for r in rows if r[0] == "dup"})
    assert reports.dedup_tweets(df).count() == len(rows) - 999
