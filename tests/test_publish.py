"""Publishing, replacing and incrementally extending the six tables."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import lines_df
from tagloom import jobs
from tagloom.operators import ingest as ing
from tagloom.plans import publish
from tagloom.schemas import PUBLISHED
from tagloom.sources.lines import day_range, select_days


def _same(a, b):
    cols = b.columns
    return a.select(*cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(*cols)).count() == 0


def test_publish_then_replace_leaves_no_stale_rows(spark, sf_dir, scratch):
    lines = jobs.lines(spark, sf_dir)
    first = {r["table_name"]: r["n_rows"] for r in publish.publish_all(spark, lines, scratch).collect()}
    assert set(first) == set(PUBLISHED)
    week = select_days(lines, day_range(dt.date(2020, 3, 1), dt.date(2020, 3, 7)))
    second = {r["table_name"]: r["n_rows"] for r in publish.publish_all(spark, week, scratch).collect()}
    stored = publish.read_published(spark, scratch)
    expected = publish.result_tables(ing.ingest_tweets(week))
    for name in PUBLISHED:
        assert stored[name].count() == second[name]
        assert _same(stored[name], expected[name]), name
    days = {r["day"] for r in stored["daily_top_hashtags"].select("day").distinct().collect()}
    assert max(days) <= dt.date(2020, 3, 7)


def test_incremental_day_equals_full_run(spark, sf_dir, scratch):
    lines = jobs.lines(spark, sf_dir)
    earlier = select_days(lines, day_range(dt.date(2020, 3, 1), dt.date(2020, 3, 20)))
    last = select_days(lines, [dt.date(2020, 3, 21)])
    publish.publish_all(spark, earlier, scratch)
    publish.incremental_publish_day(spark, scratch, last)
    full = publish.result_tables(ing.ingest_tweets(lines))
    stored = publish.read_published(spark, scratch)
    for name in PUBLISHED:
        assert _same(stored[name], full[name]), name
    try:
        publish.incremental_publish_day(spark, scratch, last)
        raise AssertionError("adding a day twice must fail")
    except ValueError:
        pass


def test_empty_input_publishes_empty_tables(spark, scratch):
    empty = lines_df(spark, {"tweet_01_03_2020.nljson": ["", "null"]})
    counts = {r["table_name"]: r["n_rows"] for r in publish.publish_all(spark, empty, scratch).collect()}
    assert counts == {name: 0 for name in PUBLISHED}
    stored = publish.read_published(spark, scratch)
    for name, ddl in PUBLISHED.items():
        assert stored[name].count() == 0
        assert [f.name for f in stored[name].schema.fields] == [c.strip().split(" ")[0] for c in ddl.split(",")]


def test_published_daily_ranking_is_partitioned_by_day(spark, sf_dir, scratch):
    lines = jobs.lines(spark, sf_dir)
    publish.publish_all(spark, lines, scratch)
    daily = publish.read_published(spark, scratch)["daily_top_hashtags"]
    plan = daily.where(F.col("day") == F.lit(dt.date(2020, 3, 1)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan


def test_publish_keeps_tweets_and_quarantine(spark, sf_dir, scratch):
    lines = jobs.lines(spark, sf_dir)
    publish.publish_all(spark, lines, scratch)
    from tagloom.plans import store

    tweets = store.read_table(spark, scratch, "tweets")
    bad = store.read_table(spark, scratch, "quarantine")
    assert tweets.count() + bad.count() == lines.count()
    assert _same(tweets, ing.ingest_tweets(lines))
    assert _same(bad, ing.quarantine_bad_lines(lines))
