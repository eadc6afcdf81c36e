"""Damaged lines that look almost whole. All lines are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tagloom.functions.tweet_json import parse_records
from tagloom.operators import learning, reports

GOOD = '{"id": 1, "lang": "en", "user": {"id": 5, "name": "A"}, "entities": {"hashtags": [{"text": "x"}]}}'
LINES = {
    GOOD: None, GOOD + "]": "unparsed", GOOD + "] junk": "unparsed", GOOD + "], 7]": "unparsed", GOOD + " " + GOOD: "unparsed",
    GOOD[:-1] + ', "retweeted_status": {"a": 1, "a": 2}}': None, "　 ": "blank", "": "blank", "[" + GOOD + "]": "not_object",
    "null": "not_object",
}


def test_only_whole_lines_are_kept(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    got = {r.line: r.reason for r in parse_records(df).select("line", "rec.reason").collect()}
    assert got == LINES


def test_every_hashtag_gets_a_topic(spark):
    pairs = spark.createDataFrame([("a", "b", 3), ("b", "c", 1)], "tag_a string, tag_b string, n_tweets long")
    counts = spark.createDataFrame([(t, 1) for t in "abcde"], "hashtag string, n_uses long")
    users = spark.createDataFrame([("u1", "a", 1), ("u2", "d", 1)], "user_id string, hashtag string, n_uses long")
    found = learning.hashtag_topic_clusters(pairs, counts, users, k=2).collect()
    assert sorted(r.hashtag for r in found) == list("abcde")


def test_running_totals_end_with_the_last_day(spark):
    day = lambda n: dt.date(2020, 3, n)
    counts = spark.createDataFrame([(day(1), "a", 2), (day(9), "b", 1)], "day date, hashtag string, n_uses long")
    found = reports.cumulative_daily_hashtag_counts(counts, day(3)).where(F.lit(True)).collect()
    assert sorted((r.day.day, r.hashtag, r.n_uses_to_date) for r in found) == [(1, "a", 2), (2, "a", 2), (3, "a", 2)]
