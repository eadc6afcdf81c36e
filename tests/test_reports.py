"""Reports and merges against rows worked out by hand; all posts, names and tags are made up for the tests."""

import datetime as dt

import pytest

from conftest import rows
from tagloom.operators import aggregates as agg
from tagloom.operators import merges, reports
from tagloom.operators import rankings as rk


def day(d, month=3):
    return dt.date(2020, month, d)


TWEETS = [
    ("1", day(1), "en", "u1", "Ada", ["x", "y", "x"]),
    ("1", day(2), "en", "u1", "Ada", ["x", "y", "x"]),
    ("2", day(1), "fr", "u2", "Bo", ["X"]),
    ("3", day(3), "en", "u1", "Ada L.", ["y", "z"]),
    ("", day(3), "en", "u3", "Bo", []),
    ("", day(3), "en", "u3", "Bo", []),
    ("4", day(4), "fr", "u3", "", ["x"]),
]


@pytest.fixture(scope="module")
def tweets(spark):
    return spark.createDataFrame(
        TWEETS, "tweet_id string, day date, lang string, user_id string, user_name string, hashtags array<string>")


@pytest.fixture(scope="module")
def occurrences(tweets):
    return agg.hashtag_occurrences(tweets)


def expect(df, wanted):
    assert rows(df) == sorted(wanted, key=repr)


def test_copies_of_a_tweet(tweets):
    expect(reports.duplicate_tweet_report(tweets), [("1", 2, day(1), day(2), 2)])
    expect(reports.dedup_tweets(tweets), [tuple(tuple(v) if isinstance(v, list) else v for v in t) for t in TWEETS if t[:2] != ("1", day(2))])


def test_late_tweets(spark):
    dated = spark.createDataFrame(
        [(day(2), "Sun Mar 01 23:59:59 +0000 2020"), (day(2), "Sun Mar 01 00:00:00 +0000 2020"),
         (day(2), "Mon Mar 02 00:00:00 +0000 2020"), (day(2), "Tue Mar 03 00:00:00 +0000 2020")],
        "day date, created_at string")
    expect(reports.late_tweet_report(dated), [(day(2), day(1), 1, 2), (day(2), day(2), 0, 1), (day(2), day(3), -1, 1)])


def test_spellings_of_a_hashtag(occurrences):
    expect(reports.hashtag_case_groups(agg.hashtag_counts(occurrences)), [("x", ("X", "x"), 6)])


def test_counts_over_days(occurrences):
    daily = agg.daily_hashtag_counts(occurrences)
    expect(reports.hashtag_day_over_day(daily), [
        (day(1), "x", 2, 0, 2), (day(2), "x", 2, 2, 0), (day(4), "x", 1, 0, 1), (day(1), "X", 1, 0, 1),
        (day(1), "y", 1, 0, 1), (day(2), "y", 1, 1, 0), (day(3), "y", 1, 1, 0), (day(3), "z", 1, 0, 1)])
    expect(reports.hashtag_first_day(daily), [
        ("x", day(1), day(4), 3, 5), ("X", day(1), day(1), 1, 1), ("y", day(1), day(3), 3, 3), ("z", day(3), day(3), 1, 1)])
    expect(reports.cumulative_daily_hashtag_counts(daily, day(3)), [
        (day(1), "x", 2), (day(2), "x", 4), (day(3), "x", 4), (day(1), "X", 1), (day(2), "X", 1), (day(3), "X", 1),
        (day(1), "y", 1), (day(2), "y", 2), (day(3), "y", 3), (day(3), "z", 1)])


def test_hashtags_used_together(tweets):
    expect(reports.hashtag_cooccurrence(tweets), [("x", "y", 2), ("y", "z", 1)])


def test_users_and_their_hashtags(occurrences):
    expect(reports.hashtag_distinct_users(occurrences), [("x", 2, 5), ("X", 1, 1), ("y", 1, 3), ("z", 1, 1)])
    expect(reports.user_distinct_hashtags(occurrences), [("u1", 3, 8), ("u2", 1, 1), ("u3", 1, 1)])
    expect(reports.top_users_per_hashtag(occurrences, 1), [("x", 0, "u1", 4), ("X", 0, "u2", 1), ("y", 0, "u1", 3), ("z", 0, "u1", 1)])
    expect(reports.top_hashtags_by_language(occurrences, 2), [("en", 0, "x", 4), ("en", 1, "y", 3), ("fr", 0, "X", 1), ("fr", 1, "x", 1)])


def test_names_of_users(tweets):
    expect(reports.user_name_history(tweets), [
        ("u1", "Ada", day(1), day(2), 2), ("u1", "Ada L.", day(3), day(3), 1), ("u3", "Bo", day(3), day(3), 2), ("u3", "", day(4), day(4), 1)])
    expect(reports.shared_display_names(tweets), [("Bo", 2, ("u2", "u3"))])


def test_histograms(tweets):
    expect(reports.hashtag_count_histogram(tweets), [(0, 2), (1, 2), (2, 1), (3, 2)])
    expect(reports.user_activity_histogram(agg.user_activity(tweets)), [(1, 1), (3, 2)])


def test_new_counts_on_top_of_last_month(spark, tweets, occurrences):
    users = spark.createDataFrame(
        [("u1", "Ada F.", day(28, 2), 10), ("u9", "Cy", day(3, 2), 1)], "user_id string, user_name string, last_day date, n_tweets bigint")
    expect(merges.merge_user_activity(users, agg.user_activity(tweets)), [
        ("u1", "Ada L.", day(3), 13), ("u2", "Bo", day(1), 1), ("u3", "", day(4), 3), ("u9", "Cy", day(3, 2), 1)])
    tags = spark.createDataFrame([("z", 4, day(9, 2)), ("old", 2, day(1, 2))], "hashtag string, n_uses bigint, last_day date")
    merged = merges.merge_hashtag_counts(tags, merges.hashtag_totals_from_daily(agg.daily_hashtag_counts(occurrences)))
    expect(merged, [("x", 5, day(4)), ("X", 1, day(1)), ("y", 3, day(3)), ("z", 5, day(3)), ("old", 2, day(1, 2))])
    assert rows(rk.top_hashtags(merged.select("hashtag", "n_uses"), 3), order=True) == [(0, "x", 5), (1, "z", 5), (2, "y", 3)]
