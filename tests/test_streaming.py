"""Streaming jobs: many micro-batches, lines out of order, and a restart in
the middle must end with the batch results, each line counted once."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import lines_df, rows
from tagloom.operators import aggregates as agg
from tagloom.operators import ingest as ing
from tagloom.operators import rankings as rk
from tagloom.streaming import changelog
from tagloom.streaming import jobs as streams


def _same(a, b):
    cols = b.columns
    return a.select(*cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(*cols)).count() == 0


@pytest.fixture(scope="module")
def landing(spark, data_root):
    """The sf0.001 lines shuffled into six files, landed in two rounds."""
    import tempfile

    root = tempfile.mkdtemp(prefix="tagloom-landing-")
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "tweet_lines.parquet"))
    parts = lines.withColumn("_p", F.abs(F.xxhash64("file_name", "line_no")) % 6)
    for p in range(6):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(root, "all", f"part{p}"))
    return root, lines


def _land(root, upto):
    """Expose the first ``upto`` files to the stream through a folder of links."""
    src = os.path.join(root, "all")
    dst = os.path.join(root, "in")
    os.makedirs(dst, exist_ok=True)
    for p in range(upto):
        folder = os.path.join(src, f"part{p}")
        for f in os.listdir(folder):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(dst, f"p{p}-{f}")):
                os.link(os.path.join(folder, f), os.path.join(dst, f"p{p}-{f}"))
    return dst


def test_counts_survive_restart(spark, landing):
    root, lines = landing
    out, ckpt = os.path.join(root, "counts"), os.path.join(root, "ckpt-counts")
    src = _land(root, 3)
    streams.stream_hashtag_counts(streams.line_stream(spark, src, 1), out, ckpt)
    first = changelog.compact(spark, out, "hashtag string, n_uses bigint", ["hashtag"])
    assert first is not None
    src = _land(root, 6)
    streams.stream_hashtag_counts(streams.line_stream(spark, src, 2), out, ckpt)
    expected = agg.hashtag_counts(agg.hashtag_occurrences(ing.ingest_tweets(lines)))
    assert _same(streams.read_hashtag_counts(spark, out), expected)
    # After a second compaction the snapshot alone holds the same totals.
    assert changelog.compact(spark, out, "hashtag string, n_uses bigint", ["hashtag"]) > first
    assert _same(streams.read_hashtag_counts(spark, out), expected)


def test_ingest_and_daily_ranking_survive_restart(spark, landing):
    root, lines = landing
    src_dir = os.path.join(root, "in2")
    os.makedirs(src_dir, exist_ok=True)
    out, ckpt = os.path.join(root, "ingest"), os.path.join(root, "ckpt-ingest")
    dout, dckpt = os.path.join(root, "daily"), os.path.join(root, "ckpt-daily")
    rout, rckpt = os.path.join(root, "ranked"), os.path.join(root, "ckpt-ranked")
    for upto in (2, 6):
        for p in range(upto):
            folder = os.path.join(root, "all", f"part{p}")
            for f in os.listdir(folder):
                target = os.path.join(src_dir, f"p{p}-{f}")
                if f.endswith(".parquet") and not os.path.exists(target):
                    os.link(os.path.join(folder, f), target)
        streams.stream_ingest(streams.line_stream(spark, src_dir, 1), out, ckpt)
        streams.stream_daily_hashtag_counts(streams.line_stream(spark, src_dir, 1), dout, dckpt)
        streams.stream_daily_rankings(streams.line_stream(spark, src_dir, 1), rout, rckpt)
    assert _same(streams.read_stream_tweets(spark, out), ing.ingest_tweets(lines))
    assert _same(streams.read_stream_quarantine(spark, out), ing.quarantine_bad_lines(lines))
    expected = rk.daily_top_hashtags(agg.daily_hashtag_counts(agg.hashtag_occurrences(ing.ingest_tweets(lines))))
    assert _same(streams.read_daily_top_hashtags(spark, dout), expected)
    assert _same(streams.read_daily_rankings(spark, rout), expected)


def test_user_and_language_streams(spark, landing):
    root, lines = landing
    src = _land(root, 6)
    out, ckpt = os.path.join(root, "users"), os.path.join(root, "ckpt-users")
    streams.stream_user_activity(streams.line_stream(spark, src, 2), out, ckpt)
    assert _same(streams.read_user_activity(spark, out), agg.user_activity(ing.ingest_tweets(lines)))
    lout, lckpt = os.path.join(root, "langs"), os.path.join(root, "ckpt-langs")
    streams.stream_language_counts(streams.line_stream(spark, src, 3), lout, lckpt)
    assert _same(streams.read_language_counts(spark, lout), agg.language_activity(ing.ingest_tweets(lines)))


def test_hourly_windows_never_exceed_exact_counts(spark, landing):
    root, lines = landing
    src = _land(root, 6)
    out, ckpt = os.path.join(root, "hours"), os.path.join(root, "ckpt-hours")
    streams.stream_hourly_hashtag_windows(streams.line_stream(spark, src, 1), out, ckpt)
    got = streams.read_hourly_windows(spark, out)
    from tagloom.operators import reports
    t = ing.ingest_tweets_with_created_at(lines)
    exact = reports.hourly_hashtag_counts(t.select("created_at", F.explode("hashtags").alias("hashtag")))
    joined = got.join(exact.withColumnRenamed("n_uses", "exact"), ["hour", "hashtag"], "left")
    assert joined.where(F.col("exact").isNull() | (F.col("n_uses") > F.col("exact"))).count() == 0
    assert got.groupBy("hour", "hashtag").count().where("count > 1").count() == 0


def test_hourly_windows_are_whole_whatever_dates_the_posts_claim(spark, scratch):
    # Posts made up for the test, one of them dated 2038 and one days late.
    def post(created, tag):
        return json.dumps({"created_at": created, "user": {"id": 1}, "entities": {"hashtags": [{"text": tag}]}})

    times = {
        1: ["Sun Mar 01 23:10:00 +0000 2020", "Fri Jan 01 05:00:00 +0000 2038"],
        2: ["Mon Mar 02 08:00:00 +0000 2020", "Sun Mar 01 23:50:00 +0000 2020"],
        3: ["Tue Mar 03 09:00:00 +0000 2020"],
    }
    for day, created in times.items():
        lines = lines_df(spark, {f"tweet_0{day}_03_2020.nljson": [post(c, "a") for c in created]})
        lines.coalesce(1).write.mode("append").parquet(scratch + "/in")
        streams.stream_hourly_hashtag_windows(streams.line_stream(spark, scratch + "/in"), scratch + "/out", scratch + "/ckpt")
    assert rows(streams.read_hourly_windows(spark, scratch + "/out")) == sorted([
        (dt.datetime(2020, 3, 1, 23), "a", 2), (dt.datetime(2038, 1, 1, 5), "a", 1), (dt.datetime(2020, 3, 2, 8), "a", 1),
    ], key=repr)


def test_user_totals_are_saved_with_every_batch(spark, scratch):
    stored = spark.createDataFrame(
        [("1", "feb", dt.date(2020, 2, 9), 5), ("2", "idle", dt.date(2020, 2, 8), 3)],
        "user_id string, user_name string, last_day date, n_tweets bigint")
    for day in (1, 2):
        lines = lines_df(spark, {f"tweet_0{day}_03_2020.nljson": [json.dumps({"user": {"id": 1, "name": f"n{day}"}})]})
        lines.coalesce(1).write.mode("append").parquet(scratch + "/in")
        streams.stream_user_totals(streams.line_stream(spark, scratch + "/in"), stored, scratch + "/out", scratch + "/ckpt")
        assert rows(streams.read_user_totals(stored, scratch + "/out")) == [
            ("1", f"n{day}", dt.date(2020, 3, day), 5 + day), ("2", "idle", dt.date(2020, 2, 8), 3)]
