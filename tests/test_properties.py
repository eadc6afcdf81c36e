"""Laws the results obey on the sf0.01 tables: conservation, determinism,
prefix rankings, and merging a split of the days equals one run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagloom import jobs
from tagloom.operators import aggregates as agg
from tagloom.operators import ingest as ing
from tagloom.operators import merges
from tagloom.operators import rankings as rk


@pytest.fixture(scope="module")
def tweets(spark, sf_dir):
    return jobs.tweets(spark, sf_dir).cache()


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_conservation(tweets):
    n = tweets.count()
    assert _sum(agg.user_activity(tweets), "n_tweets") == n
    assert _sum(agg.language_activity(tweets), "n_tweets") == n
    occ = agg.hashtag_occurrences(tweets)
    n_occ = occ.count()
    assert _sum(agg.hashtag_counts(occ), "n_uses") == n_occ
    assert agg.user_hashtags(tweets).agg(F.sum(F.size("hashtags"))).first()[0] == n_occ
    hu = agg.hashtag_users(tweets)
    assert hu.where(F.size("user_names") != F.col("n_uses")).count() == 0


def test_quarantine_partitions_lines(spark, sf_dir):
    lines = jobs.lines(spark, sf_dir)
    assert ing.ingest_tweets(lines).count() + ing.quarantine_bad_lines(lines).count() == lines.count()


def test_partitioning_does_not_change_results(spark, sf_dir):
    lines = jobs.lines(spark, sf_dir)
    a = agg.hashtag_users(ing.ingest_tweets(lines.repartition(3))).collect()
    b = agg.hashtag_users(ing.ingest_tweets(lines.repartition(11, "line"))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_top_k_is_prefix(tweets):
    counts = agg.hashtag_counts(agg.hashtag_occurrences(tweets)).cache()
    small = [tuple(r) for r in rk.top_hashtags(counts, 50).orderBy("rank").collect()]
    big = [tuple(r) for r in rk.top_hashtags(counts, 51).orderBy("rank").collect()]
    assert big[:50] == small


def test_daily_ranks_never_mix_days(tweets):
    daily = rk.daily_top_hashtags(agg.daily_hashtag_counts(agg.hashtag_occurrences(tweets)), 15)
    per_day = daily.groupBy("day").agg(F.count("*").alias("n"), F.max("rank").alias("m")).collect()
    assert all(r["n"] == r["m"] + 1 <= 15 for r in per_day)


def test_merging_a_split_equals_one_run(spark, sf_dir):
    lines = jobs.lines(spark, sf_dir)
    a = ing.ingest_day_range(lines, dt.date(2020, 3, 1), dt.date(2020, 3, 9))
    b = ing.ingest_day_range(lines, dt.date(2020, 3, 10), dt.date(2020, 3, 21))
    whole = ing.ingest_tweets(lines)
    pairs = [
        (merges.merge_user_activity(agg.user_activity(a), agg.user_activity(b)), agg.user_activity(whole)),
        (merges.merge_user_hashtags(agg.user_hashtags(a), agg.user_hashtags(b)), agg.user_hashtags(whole)),
        (merges.merge_hashtag_users(agg.hashtag_users(a), agg.hashtag_users(b)), agg.hashtag_users(whole)),
        (merges.merge_language_activity(agg.language_activity(a), agg.language_activity(b)), agg.language_activity(whole)),
    ]
    for merged, one in pairs:
        cols = one.columns
        assert merged.select(*cols).exceptAll(one).count() == 0
        assert one.exceptAll(merged.select(*cols)).count() == 0


def test_overall_leader_is_not_a_daily_leader(spark):
    # Day 1: a x3, c x2; day 2: b x3, c x2 -> daily leaders a and b, overall leader c.
    rows = [(dt.date(2020, 3, 1), "a", 3), (dt.date(2020, 3, 1), "c", 2),
            (dt.date(2020, 3, 2), "b", 3), (dt.date(2020, 3, 2), "c", 2)]
    daily = spark.createDataFrame(rows, "day date, hashtag string, n_uses bigint")
    leaders = {r["hashtag"] for r in rk.daily_top_hashtags(daily, 1).collect()}
    assert leaders == {"a", "b"}
    totals = daily.groupBy("hashtag").agg(F.sum("n_uses").alias("n_uses"))
    assert rk.top_hashtags(totals, 1).first()["hashtag"] == "c"


def test_depth_cut_and_count_lookup(spark):
    # 10,001 tags used once each: 10,000 are ranked, the last one is still counted.
    counts = spark.range(10001).select(F.format_string("t%05d", "id").alias("hashtag"), F.lit(1).cast("bigint").alias("n_uses"))
    top = rk.top_hashtags(counts)
    assert top.count() == 10000
    assert top.where(F.col("hashtag") == "t10000").count() == 0
    assert counts.where(F.col("hashtag") == "t10000").count() == 1


def test_results_do_not_depend_on_session_time_zone(spark, sf_dir):
    def snapshot():
        return (sorted(map(tuple, jobs.hourly_hashtag_counts(spark, sf_dir).collect())),
                sorted(map(tuple, jobs.late_tweet_report(spark, sf_dir).collect())))

    before = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
