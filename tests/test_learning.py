"""Learned models: naive Bayes against a brute-force scorer and held-out
accuracy, embeddings against exact PPMI cosines, forecasts against numpy."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom import jobs
from tagloom.operators import aggregates as agg
from tagloom.operators import learning, reports


@pytest.fixture(scope="module")
def tweets(spark, sf_dir):
    return jobs.tweets(spark, sf_dir).cache()


def test_scores_match_brute_force(spark):
    # Made-up labelled tweets and three to predict.
    rows = [("1", "en", "u1", ["a", "b"]), ("2", "en", "u1", ["a"]), ("3", "fr", "u2", ["c"]),
            ("4", "fr", "u2", ["c", "b"]), ("5", "und", "u9", ["a", "c", "c"]), ("6", "", "u9", ["zzz"]),
            ("7", "und", "u2", ["a"])]
    df = spark.createDataFrame([(i, dt.date(2020, 3, 1), l, u, "n", h) for i, l, u, h in rows],
                               "tweet_id string, day date, lang string, user_id string, user_name string, hashtags array<string>")
    got = {r["tweet_id"]: r["predicted_lang"] for r in learning.language_from_hashtags(df, shrinkage=5.0).collect()}
    known = [r for r in rows if r[1] not in ("und", "")]
    prior = {l: c / len(known) for l, c in Counter(r[1] for r in known).items()}
    counts = defaultdict(Counter)
    for _, l, u, h in known:
        counts[l].update(["tag:" + t for t in h] + ["script:latin"] + ["user:" + u])

    def score(lang, user, tags):
        feats = ["tag:" + t for t in tags] + (["script:latin"] if tags else []) + ["user:" + user]
        return math.log(prior[lang]) + sum(math.log1p(counts[lang][f] / (5.0 * prior[lang])) for f in feats)

    for i, _, user, tags in rows[4:]:
        assert got[i] == max(prior, key=lambda l: (score(l, user, tags), l))


def test_held_out_accuracy_beats_majority(tweets):
    known = tweets.where(~F.col("lang").isin("und", "") & (F.size("hashtags") > 0))
    fold = F.pmod(F.xxhash64("tweet_id", "user_id", "day"), F.lit(5)) == 0
    train, test = known.where(~fold), known.where(fold)
    model = learning.fit_language_model(train)
    pred = learning.predict_language(model, test).join(
        test.select("tweet_id", "day", "user_id", F.col("lang").alias("truth")).dropDuplicates(), ["tweet_id", "day", "user_id"])
    acc = pred.agg(F.avg((F.col("predicted_lang") == F.col("truth")).cast("double"))).first()[0]
    majority = train.groupBy("lang").count().orderBy(F.desc("count")).first()["lang"]
    base = test.agg(F.avg((F.col("lang") == majority).cast("double"))).first()[0]
    assert acc > base


def test_embeddings_track_exact_ppmi_cosine(tweets):
    co = reports.hashtag_cooccurrence(tweets).cache()
    counts = agg.hashtag_counts(agg.hashtag_occurrences(tweets))
    vec = {r["hashtag"]: np.array(r["vector"]) for r in learning.hashtag_embeddings(co, dim=256).collect()}
    rows = defaultdict(dict)
    for r in learning.ppmi(co).collect():
        rows[r["tag"]][r["ctx"]] = r["pmi"]
    tags = sorted(t for t in rows if len(rows[t]) >= 3)[:60]
    exact, approx = [], []
    for i, a in enumerate(tags):
        for b in tags[i + 1:]:
            keys = set(rows[a]) | set(rows[b])
            va = np.array([rows[a].get(k, 0.0) for k in keys])
            vb = np.array([rows[b].get(k, 0.0) for k in keys])
            exact.append(va @ vb / (np.linalg.norm(va) * np.linalg.norm(vb)))
            approx.append(float(vec[a] @ vec[b]))
    assert all(abs(np.linalg.norm(v) - 1) < 1e-9 for v in vec.values())
    # A random projection to d dimensions keeps each cosine within a few 1/sqrt(d).
    errors = np.abs(np.array(exact) - np.array(approx))
    assert np.quantile(errors, 0.99) < 4 / np.sqrt(256)
    assert errors.mean() < 1.5 / np.sqrt(256)


def test_topic_clusters_cover_frequent_tags(spark, sf_dir):
    out = jobs.hashtag_topic_clusters(spark, sf_dir).collect()
    assert out and all(0 <= r["topic"] < 20 for r in out)
    assert len({r["hashtag"] for r in out}) == len(out)


def test_forecast_matches_least_squares(tweets):
    daily = agg.daily_hashtag_counts(agg.hashtag_occurrences(tweets)).cache()
    first, last = dt.date(2020, 3, 1), dt.date(2020, 3, 21)
    fc = {r["hashtag"]: r for r in learning.hashtag_volume_forecast(daily, first, last, top_n=10).collect()}
    series = defaultdict(lambda: np.zeros(21))
    for r in daily.where(F.col("hashtag").isin(list(fc))).collect():
        series[r["hashtag"]][(r["day"] - first).days] = r["n_uses"]
    for tag, r in fc.items():
        slope, intercept = np.polyfit(np.arange(21), series[tag], 1)
        assert abs(r["trend_per_day"] - slope) < 1e-6
        assert abs(r["forecast_n_uses"] - max(intercept + slope * 21, 0)) < 1e-6
        assert r["last_n_uses"] == series[tag][20]
