"""Spark must not take parsed tables for small ones and copy them to every task."""

import datetime as dt
import io
import os
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tagloom.operators import aggregates as agg
from tagloom.operators import reports, segments
from tagloom.operators import ingest as ing
from tagloom.sources.lines import read_line_table


def estimated_bytes(df):
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def stored_lines(spark, scratch):
    path = os.path.join(scratch, "lines")
    line = F.format_string('{"id":%d,"user":{"id":%d,"name":"n"},"entities":{"hashtags":[{"text":"t%d"}]}}', "id", "id", "id")
    spark.range(2000).select(
        F.lit("tweet_01_03_2020.nljson").alias("file_name"), F.col("id").alias("line_no"), line.alias("line")
    ).write.parquet(path)
    return read_line_table(spark, path)


def test_the_followers_of_users_are_not_taken_for_a_small_table(spark, scratch):
    lines = stored_lines(spark, scratch)
    followers = reports.user_hashtag_followers(ing.ingest_tweets_with_followers(lines))
    assert estimated_bytes(followers) > estimated_bytes(lines) / 20


def test_the_hashtags_of_users_are_not_taken_for_a_small_table(spark, scratch):
    lines = stored_lines(spark, scratch)
    counts = agg.user_hashtag_counts(agg.hashtag_occurrences(ing.ingest_tweets(lines)))
    assert estimated_bytes(counts) > estimated_bytes(lines) / 20


def plan_of(df):
    plan = io.StringIO()
    with redirect_stdout(plan):
        df.explain()
    return plan.getvalue()


def test_where_lists_begin_is_not_sent_to_every_task(spark, scratch):
    path = os.path.join(scratch, "counts")
    spark.createDataFrame([("u", "a", 2), ("u", "b", 1)], "user_id string, hashtag string, n_uses bigint").write.parquet(path)
    lists = segments.segmented(spark.read.parquet(path), "user_id", "hashtag")
    assert [r["items"] for r in lists.collect()] == [["a", "a", "b"]]
    assert "Broadcast" not in plan_of(lists)
