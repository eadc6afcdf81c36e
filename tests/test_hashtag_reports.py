"""Reports on hashtags against rows worked out by hand; all input is made up for the tests."""

import datetime as dt
import json

from conftest import lines_df, rows
from tagloom.operators import ingest, learning, reports


def day(d):
    return dt.date(2020, 3, d)


def test_trending_compares_a_day_with_the_week_before(spark):
    counts = spark.createDataFrame(
        [(day(1), "a", 7), (day(8), "a", 4), (day(8), "b", 2), (day(8), "c", 2), (day(9), "a", 3)],
        "day date, hashtag string, n_uses bigint")
    assert rows(reports.trending_hashtags(counts, day(1), k=2)) == [
        (day(8), 0, "a", 4, 7, 2.0), (day(8), 1, "b", 2, 0, 2.0), (day(9), 0, "a", 3, 4, 3 / (4 / 7 + 1))]


def test_reach_takes_the_latest_known_followers_once_per_user(spark):
    def post(user, followers, *tags):
        return json.dumps({"user": {"id": user, "followers_count": followers},
                           "entities": {"hashtags": [{"text": t} for t in tags]}})

    lines = lines_df(spark, {
        "tweet_01_03_2020.nljson": [post(1, 900, "a", "a"), post(2, 5, "a"), post(3, "12", "a")],
        "tweet_02_03_2020.nljson": [post(1, 10), post(1, 20), post(2, -1, "b"), post(2, 2**31), post(2, 1.5)],
    })
    pairs = reports.user_hashtag_followers(ingest.ingest_tweets_with_followers(lines))
    assert rows(reports.hashtag_reach(pairs)) == [("a", 3, 25), ("b", 1, 5)]


def test_influencers_count_each_adopter_once(spark):
    def at(second):
        return f"Sun Mar 01 10:00:{second:02d} +0000 2020"

    tweets = spark.createDataFrame(
        [("u1", at(1), ["new", "new"]), ("u2", at(1), ["new"]), ("u3", at(2), ["new", "known"]), ("u3", at(3), ["new"]),
         ("u4", "no time", ["new"]), ("", at(0), ["new"]), ("u3", at(4), ["own"])],
        "user_id string, created_at string, hashtags array<string>")
    known = spark.createDataFrame([("known",)], "hashtag string")
    names = spark.createDataFrame([(f"u{i}", f"n{i}") for i in range(1, 5)], "user_id string, user_name string")
    assert rows(reports.influencers(reports.first_uses(tweets, known), names)) == [
        ("u1", "n1", 1, 1), ("u2", "n2", 1, 1), ("u3", "n3", 1, 0)]


def test_language_prediction_takes_any_number_of_codes(spark):
    known = [(str(i), f"code{i}", f"u{i}", [f"t{i}"]) for i in range(2001)]
    df = spark.createDataFrame(known + [("x", "und", "new", ["t1999"])], "tweet_id string, lang string, user_id string, hashtags array<string>")
    got = learning.language_from_hashtags(df.withColumn("day", reports.F.lit(day(1)))).collect()
    assert [r["predicted_lang"] for r in got] == ["code1999"]
