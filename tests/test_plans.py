"""Physical plan shape: one parse per line, partial aggregation before every
shuffle, bounded top-k, group limits on both sides of the per-day shuffle,
pushed-down day selection, and no Python evaluation anywhere."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tagloom import jobs
from tagloom.operators import ingest as ing
from tagloom.plans import publish, store
from tagloom.sources.lines import day_range, read_daily_files, read_days, select_days


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _run_steps(df) -> str:
    """The compiled steps of the plan that was run, in which reused exchanges have none."""
    df.collect()
    return "\n".join(line for line in _plan(df).splitlines() if "*(" in line)


def _computed(spark, sf_dir, name):
    """A job's result as computed from the lines, before it is stored."""
    tweets = jobs.tweets(spark, sf_dir)
    tables = {"ingest_tweets": tweets} | publish.result_tables(tweets)
    return tables[name] if name in tables else getattr(jobs, name)(spark, sf_dir)


@pytest.fixture(autouse=True)
def no_cached_plans(spark):
    # Cached results of other tests would replace the plans under inspection.
    spark.catalog.clearCache()


@pytest.mark.parametrize("name", ["ingest_tweets", "user_activity", "hashtag_users", "daily_top_hashtags",
                                  "top_hashtags", "hashtag_cooccurrence", "dedup_tweets"])
def test_one_parse_and_no_python(spark, sf_dir, name):
    result = _computed(spark, sf_dir, name)
    assert _run_steps(result).count("parseJson") == 1
    plan = _plan(result)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_partial_aggregation_before_shuffle(spark, sf_dir):
    plan = _plan(jobs.hashtag_counts(spark, sf_dir))
    assert "partial_count" in plan
    plan = _plan(_computed(spark, sf_dir, "user_activity"))
    assert "HashAggregate" in plan and "partial_count" in plan


def test_bounded_top_k(spark, sf_dir):
    assert "TakeOrderedAndProject" in _plan(_computed(spark, sf_dir, "top_hashtags"))


def test_group_limit_on_both_sides(spark, sf_dir):
    plan = _plan(_computed(spark, sf_dir, "daily_top_hashtags"))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_day_selection_is_pushed_to_the_scan(spark, sf_dir):
    lines = jobs.lines(spark, sf_dir)
    picked = ing.ingest_tweets(select_days(lines, day_range(dt.date(2020, 3, 5), dt.date(2020, 3, 6))))
    plan = _plan(picked)
    assert "PushedFilters: [In(file_name" in plan or "PushedFilters: [IsNotNull(file_name), In(file_name" in plan


def test_raw_daily_files_give_the_same_tweets(spark, sf_dir, scratch):
    lines = jobs.lines(spark, sf_dir).where("file_name IN ('tweet_01_03_2020.nljson', 'tweet_02_03_2020.nljson')")
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, ls in by_file.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write("\n".join(ls) + "\n")
    raw = read_daily_files(spark, os.path.join(scratch, "tweet_*_03_2020.nljson"))
    a = ing.ingest_tweets(raw)
    b = ing.ingest_tweets(lines)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    picked = read_days(spark, scratch, [dt.date(2020, 3, 2)])
    assert {r["file_name"] for r in picked.select("file_name").distinct().collect()} == {"tweet_02_03_2020.nljson"}
    with pytest.raises(Exception):
        read_days(spark, scratch, [dt.date(2020, 3, 3)]).count()


def test_stored_files_cover_separate_key_ranges(spark, scratch):
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf, "false")
    try:
        df = spark.range(1000).select(F.format_string("%04d", "id").alias("lang"), F.col("id").alias("n_tweets"))
        store.publish_folders(spark, scratch, {"language_activity": store.stage_table(df, scratch, "language_activity")})
    finally:
        spark.conf.set(conf, "true")
    stored = store.read_table(spark, scratch, "language_activity").groupBy(F.input_file_name())
    ranges = sorted((r["low"], r["high"]) for r in stored.agg(F.min("lang").alias("low"), F.max("lang").alias("high")).collect())
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
