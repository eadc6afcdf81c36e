"""Cell export round trip and batch answering of logged requests."""

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tagloom import jobs
from tagloom.plans import cells


def test_cells_round_trip(spark, sf_dir, scratch):
    tables = jobs._tables(spark, sf_dir)
    exported = cells.export_cells(tables)
    exported.write.parquet(scratch + "/cells")
    rebuilt = cells.import_cells(spark.read.parquet(scratch + "/cells"))
    for name, original in tables.items():
        cols = [c for c in original.columns if c != "last_day"]
        assert original.select(*cols).exceptAll(rebuilt[name].select(*cols)).count() == 0, name
        assert rebuilt[name].select(*cols).exceptAll(original.select(*cols)).count() == 0, name


def test_cell_layout(spark):
    ua = spark.createDataFrame([("7", "A, B", None, 3)], "user_id string, user_name string, last_day date, n_tweets bigint")
    hu = spark.createDataFrame([("t", 2, ["A, B", "C"])], "hashtag string, n_uses bigint, user_names array<string>")
    uh = spark.createDataFrame([("7", ["a", "b"])], "user_id string, hashtags array<string>")
    dt_ = spark.createDataFrame([("2020-03-01", 3, "t", 2)], "day string, rank bigint, hashtag string, n_uses bigint").withColumn("day", F.to_date("day"))
    empty_la = spark.createDataFrame([], "lang string, n_tweets bigint")
    empty_th = spark.createDataFrame([], "rank bigint, hashtag string, n_uses bigint")
    out = cells.export_cells({"user_activity": ua, "language_activity": empty_la, "user_hashtags": uh,
                              "hashtag_users": hu, "top_hashtags": empty_th, "daily_top_hashtags": dt_})
    got = set(rows(out))
    assert ("tweets_by_user", "7", "name", "", "A, B") in got
    assert ("users_hashtags", "7", "hashtags", "", "a,b,") in got
    assert ("users_by_hashtag", "t", "users", "", '["A, B","C"]') in got
    assert ("topK_hashtags_by_day", "2020-03-01-3", "hashtag", "count", "2") in got


# Requests made up for the test, covering each validation rule.
REQUESTS = [
    (1, "/user/tweets/:userId", "48213", None, None, None, None),
    (2, "/user/tweets/:userId", "", None, None, None, "missing_key"),
    (3, "/hashtag/count/:hashtagId", None, None, None, None, "missing_key"),
    (4, "/hashtag/topk/:k", None, None, None, "007", None),
    (5, "/hashtag/topk/:k", None, None, None, "0", "bad_k"),
    (6, "/hashtag/topk/:k", None, None, None, "-5", "bad_k"),
    (7, "/hashtag/topk/:k", None, None, None, " 20", "bad_k"),
    (8, "/hashtag/topkByDay/:day/:k", None, None, "07", "20", None),
    (9, "/hashtag/topkByDay/:day/:k", None, None, "22", "abc", "bad_day"),
    (10, "/hashtag/topkByDay/:day/:k", None, None, "2020-03-01", "5", "bad_day"),
    (11, "/hashtag/topkByDay/:day/:k", None, None, "1", "", "bad_k"),
    (12, "/user/tweetsByLang", None, None, None, None, None),
    (13, "/hashtag/topk/:k", None, None, None, "99999999999999999999", None),
]


@pytest.fixture(scope="module")
def request_df(spark):
    data = [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in REQUESTS]
    return spark.createDataFrame(data, "request_id bigint, route string, user_id string, hashtag string, day string, k string")


def test_cells_as_bytes(spark):
    la = spark.createDataFrame([("ja", 2)], "lang string, n_tweets bigint")
    empty = {
        "user_activity": spark.createDataFrame([], "user_id string, user_name string, last_day date, n_tweets bigint"),
        "user_hashtags": spark.createDataFrame([], "user_id string, hashtags array<string>"),
        "hashtag_users": spark.createDataFrame([], "hashtag string, n_uses bigint, user_names array<string>"),
        "top_hashtags": spark.createDataFrame([], "rank bigint, hashtag string, n_uses bigint"),
        "daily_top_hashtags": spark.createDataFrame([], "day date, rank bigint, hashtag string, n_uses bigint"),
    }
    (r,) = cells.export_cells({"language_activity": la, **empty}, as_bytes=True).collect()
    assert bytes(r["row_key"]) == "ja".encode("utf-8") and bytes(r["value"]) == b"2"
