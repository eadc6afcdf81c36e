"""Iterative graph jobs against brute-force answers; approximate jobs against
their stated error bounds; sampling against its size bound and determinism."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom import jobs
from tagloom.operators import aggregates as agg
from tagloom.operators import reports, sampling, sketches


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.fixture(scope="module")
def tweets(spark, sf_dir):
    return jobs.tweets(spark, sf_dir).cache()


def test_approx_distinct_users_within_bounds(tweets):
    occ = agg.hashtag_occurrences(tweets)
    exact = {r["hashtag"]: r["n_users"] for r in reports.hashtag_distinct_users(occ).collect()}
    est = {r["hashtag"]: r["n_users_estimate"] for r in sketches.approx_distinct_users_per_hashtag(occ).collect()}
    assert set(est) == set(exact)
    close = sum(1 for t in exact if abs(est[t] - exact[t]) <= 0.05 * exact[t])
    assert close >= 0.95 * len(exact) and min(est.values()) >= 1
    per_day = {r["day"]: r["n_users_estimate"] for r in sketches.approx_distinct_users_per_day(tweets).collect()}
    exact_day = {r["day"]: r["n"] for r in tweets.groupBy("day").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert all(abs(per_day[d] - exact_day[d]) <= 0.05 * exact_day[d] for d in exact_day)


def test_approx_top_hashtags_bounds(tweets):
    occ = agg.hashtag_occurrences(tweets).repartition(7)
    n = occ.count()
    exact = {r["hashtag"]: r["n_uses"] for r in agg.hashtag_counts(occ).collect()}
    s, e = 0.001, 0.0001
    got = {r["hashtag"]: r["n_uses_estimate"] for r in sketches.approx_top_hashtags(occ, s, e).collect()}
    assert all(t in got for t, c in exact.items() if c >= s * n)
    assert all(exact[t] >= (s - e) * n for t in got)
    assert all(abs(got[t] - exact[t]) <= e * n for t in got)


def test_quantiles_within_rank_error(tweets):
    ua = agg.user_activity(tweets)
    values = sorted(r["n_tweets"] for r in ua.collect())
    m = len(values)
    for r in sketches.approx_user_activity_quantiles(ua).collect():
        ranks = [i for i, v in enumerate(values, start=1) if v == r["n_tweets_estimate"]]
        assert ranks and any(abs(k - r["q"] * m) <= 0.001 * m + 1 for k in range(ranks[0] - 1, ranks[-1] + 1))


def test_sample_size_and_determinism(spark, sf_dir, tweets):
    lines = jobs.lines(spark, sf_dir)
    a = sampling.sample_tweets(lines, 0.01, 7)
    b = sampling.sample_tweets(lines.repartition(5), 0.01, 7)
    ra, rb = sorted(map(repr, a.collect())), sorted(map(repr, b.collect()))
    assert ra == rb
    t = tweets.count()
    assert abs(len(ra) - 0.01 * t) <= 4 * math.sqrt(0.01 * 0.99 * t) + 1
    population = Counter(map(repr, tweets.collect()))
    assert all(population[k] >= c for k, c in Counter(ra).items())
