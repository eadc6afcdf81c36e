"""Line-level validity rules of ingest and the reason each dropped line gets.

Every line below is made up for the test; several are deliberately damaged.
"""

import datetime as dt

import pytest

from conftest import lines_df, rows
from tagloom.operators import ingest as ing

F1 = "tweet_01_03_2020.nljson"

# (line, expected reason or None when kept, expected kept row fields)
CASES = [
    ("", "blank", None),
    ("   \t ", "blank", None),
    ("null", "not_object", None),
    ('"just text"', "not_object", None),
    ("5", "not_object", None),
    ('[{"user":{"id":1}}]', "not_object", None),
    ('{"user":{"id":1}', "unparsed", None),
    ('{"user":{"id":1}} junk', "unparsed", None),
    ('{"user":{"id":1}}{"user":{"id":2}}', "unparsed", None),
    ("{user:{id:1}}", "unparsed", None),
    ('{"delete":{"status":{"id":1}}}', "no_user", None),
    ('{"user":null}', "no_user", None),
    ('{"user":"bob"}', "no_user", None),
    ('{"User":{"id":1}}', "no_user", None),
    ('{"user":{"id":1},"entities":{"hashtags":"x"}}', "bad_type", None),
    ('{"user":{"id":1},"entities":[]}', "bad_type", None),
    ('{"user":{"id":1},"entities":{"hashtags":[1]}}', "bad_type", None),
    ('{"lang":{"a":1},"user":{"id":1}}', "bad_type", None),
    ('{"lang":true,"user":{"id":1}}', "bad_type", None),
    ('{"id":[1],"user":{"id":1}}', "bad_type", None),
    ('{"user":{"id":{"x":1}}}', "bad_type", None),
    ('{"user":{"id":1,"name":false}}', "bad_type", None),
    ('{"created_at":{},"user":{"id":1}}', "bad_type", None),
    ('{"user":{}}', None, ("", "", "", "", ())),
    ('{"lang":null,"user":{"id":1}}', None, ("", "", "1", "", ())),
    ('{"user":{"id":1},"entities":{"hashtags":null}}', None, ("", "", "1", "", ())),
    ('{"user":{"id":1},"entities":null}', None, ("", "", "1", "", ())),
    ('{"user":{"id":1},"entities":{"hashtags":[{},null,{"text":""},{"text":null},{"text":"a"},{"text":"a"}]}}',
     None, ("", "", "1", "", ("a", "a"))),
    ('{"id":"0012","lang":"xx","user":{"id":12345678901234567890,"name":" Zoë \\"Z\\" "}}',
     None, ("0012", "xx", "12345678901234567890", ' Zoë "Z" ', ())),
    ('  {"id":1,"user":{"id":"7","name":"caf\\u00e9"}}  ', None, ("1", "", "7", "café", ())),
    ('{"user":{"id":1},"entities":{"hashtags":[{"text":"Caf\\u00e9"},{"text":"Cafe\\u0301"}]}}',
     None, ("", "", "1", "", ("Caf\u00e9", "Cafe\u0301"))),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = lines_df(spark, {F1: [c[0] for c in CASES]})
    kept = {r["line_no"]: r for r in ing.parse_lines(df).collect()}
    return kept


@pytest.mark.parametrize("i", range(len(CASES)))
def test_line_rule(parsed, i):
    line, reason, fields = CASES[i]
    rec = parsed[i + 1]["rec"]
    assert rec["reason"] == reason, line
    if fields is not None:
        got = (rec["tweet_id"], rec["lang"], rec["user_id"], rec["user_name"], tuple(rec["hashtags"]))
        assert got == fields


def test_quarantine_and_tweets_partition_input(spark):
    df = lines_df(spark, {F1: [c[0] for c in CASES]})
    kept, bad = ing.split_valid_and_quarantined(df)
    assert kept.count() + bad.count() == len(CASES)
    assert bad.count() == ing.quarantine_bad_lines(df).count()
    assert {r["reason"] for r in bad.collect()} == {"blank", "not_object", "unparsed", "no_user", "bad_type"}


def test_day_comes_from_file_name(spark):
    df = lines_df(spark, {
        "tweet_05_03_2020.nljson": ['{"created_at":"Sun Mar 01 10:00:00 +0000 2020","user":{"id":1}}'],
    })
    assert [r["day"] for r in ing.ingest_tweets(df).collect()] == [dt.date(2020, 3, 5)]


def test_undated_file_name_fails(spark):
    df = lines_df(spark, {"notes.txt": ['{"user":{"id":1}}']})
    with pytest.raises(Exception):
        ing.ingest_tweets(df).collect()


def test_day_range(spark):
    files = {f"tweet_{d:02d}_03_2020.nljson": ['{"user":{"id":%d}}' % d] for d in (1, 2, 3, 5)}
    df = lines_df(spark, files)
    got = rows(ing.ingest_day_range(df, "2020-03-02", "2020-03-03").select("user_id"))
    assert got == [("2",), ("3",)]
    with pytest.raises(ValueError):
        ing.ingest_day_range(df, "2020-03-03", "2020-03-05")


def test_file_report(spark):
    df = lines_df(spark, {F1: [c[0] for c in CASES]})
    (r,) = ing.ingest_file_report(df).collect()
    n_valid = sum(1 for c in CASES if c[1] is None)
    assert (r["n_lines"], r["n_valid"], r["n_dropped"]) == (len(CASES), n_valid, len(CASES) - n_valid)
    assert r["n_with_hashtags"] == 2
    assert r["n_distinct_tweet_ids"] == 3


def test_same_rows_whichever_columns_are_selected(spark, sf_dir):
    from tagloom import jobs

    tweets = ing.ingest_tweets(jobs.lines(spark, sf_dir))
    n = tweets.count()
    for cols in (["user_id"], ["hashtags"], ["day"], ["tweet_id", "lang"]):
        assert tweets.select(*cols).count() == n
    assert tweets.where("user_id IS NULL OR lang IS NULL OR hashtags IS NULL").count() == 0
