"""Published versions, single tables, corrected days and deletions on small inputs made up for the tests."""

import datetime as dt
import json
import os
import re

import pytest

from conftest import lines_df, rows
from tagloom import jobs
from tagloom.operators import ingest
from tagloom.plans import publish, store
from tagloom.sources.lines import read_days


def post(tweet_id, user, name, *tags):
    return json.dumps({"id": tweet_id, "lang": "en", "user": {"id": user, "name": name},
                       "entities": {"hashtags": [{"text": t} for t in tags]}})


DAY1, DAY2, DAY3 = (f"tweet_0{d}_03_2020.nljson" for d in (1, 2, 3))
FILES = {DAY1: [post(1, 7, "old", "a"), post(2, 8, "x")], DAY2: [post(3, 7, "new", "a", "b")]}


def _all(spark, root):
    return {name: rows(df) for name, df in publish.read_published(spark, root).items()}


def test_a_stopped_run_leaves_the_earlier_version(spark, scratch, monkeypatch):
    publish.publish_all(spark, lines_df(spark, FILES), scratch)
    before = _all(spark, scratch)

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(publish, "_stage_from_counts", stop)
    with pytest.raises(RuntimeError):
        publish.publish_all(spark, lines_df(spark, {DAY3: [post(9, 9, "z", "c")]}), scratch)
    assert _all(spark, scratch) == before


def test_one_table_is_replaced_and_the_others_stay(spark, scratch):
    publish.publish_all(spark, lines_df(spark, FILES), scratch)
    before = _all(spark, scratch)
    new = ingest.ingest_tweets(lines_df(spark, {DAY3: [post(4, 9, "z", "c")]}))
    with pytest.raises(ValueError):
        publish.publish_tables(spark, new, scratch, ["user_activity", "no_such_table"])
    assert _all(spark, scratch) == before
    publish.publish_tables(spark, new, scratch, ["user_activity"])
    assert _all(spark, scratch) == before | {"user_activity": [("9", "z", dt.date(2020, 3, 3), 1)]}
    with pytest.raises(ValueError):  # the tables now cover different days
        publish.incremental_publish_day(spark, scratch, lines_df(spark, {DAY3: [post(4, 9, "z")]}))


def test_corrected_day_leaves_nothing_of_the_wrong_file(spark, scratch):
    wrong = FILES | {DAY2: [post(5, 7, "wrong", "c"), "damaged"]}
    publish.publish_all(spark, lines_df(spark, wrong), scratch + "/corrected")
    publish.publish_all(spark, lines_df(spark, FILES), scratch + "/right")
    right = lines_df(spark, {DAY2: FILES[DAY2]})
    for _ in range(2):
        publish.republish_day(spark, scratch + "/corrected", dt.date(2020, 3, 2), right)
        assert _all(spark, scratch + "/corrected") == _all(spark, scratch + "/right")
    assert store.read_table(spark, scratch + "/corrected", "quarantine").count() == 0
    with pytest.raises(ValueError):
        publish.republish_day(spark, scratch + "/corrected", dt.date(2020, 3, 3), right)
    with pytest.raises(ValueError):
        publish.republish_day(spark, scratch + "/corrected", dt.date(2020, 3, 1), right)


def _stored(spark, root):
    """Everything that a published state keeps, its tweets included."""
    return {name: rows(df) for name, df in store.read_tables(spark, root, [*store.SORT, "tweets"]).items()}


def test_changed_days_equal_a_full_publish_without_other_days_tweets(spark, scratch, monkeypatch):
    files = {
        DAY1: [post(1, 7, "first", "a", "a", "b"), post(2, 8, "x", "c"), post(3, 9, "gone", "d")],
        DAY2: [post(4, 7, "second", "a"), post(5, 8, "y", "c"), post(6, 5, None, "b")],
        DAY3: [post(7, 7, "third", "a", "e")],
    }
    corrected = [post(8, 7, "2nd", "b", "b"), post(9, 6, "new", "a")]
    publish.publish_all(spark, lines_df(spark, files), scratch + "/kept")
    read, read_folders = set(), store.read_folders

    def noting(spark, root, name, folders):
        read.update(folder[-10:] for folder in folders if name == "tweets")
        return read_folders(spark, root, name, folders)

    monkeypatch.setattr(store, "read_folders", noting)
    publish.republish_day(spark, scratch + "/kept", dt.date(2020, 3, 2), lines_df(spark, {DAY2: corrected}))
    assert read == {"2020-03-02"}
    publish.publish_all(spark, lines_df(spark, files | {DAY2: corrected}), scratch + "/full")
    assert _stored(spark, scratch + "/kept") == _stored(spark, scratch + "/full")

    # The third day loses its only tweet, the first one of three.
    publish.remove_tweets(spark, scratch + "/kept", spark.createDataFrame([("7",), ("3",), ("404",)], "tweet_id string"))
    left = {DAY1: files[DAY1][:2], DAY2: corrected}
    publish.publish_all(spark, lines_df(spark, left), scratch + "/left")
    assert _stored(spark, scratch + "/kept") == _stored(spark, scratch + "/left")


def test_deleted_tweets_leave_tables_of_different_days(spark, scratch):
    publish.publish_all(spark, lines_df(spark, FILES), scratch)
    other = ingest.ingest_tweets(lines_df(spark, {DAY3: [post(4, 9, "z", "c")]}))
    publish.publish_tables(spark, other, scratch, ["user_activity"])
    publish.remove_tweets(spark, scratch, spark.createDataFrame([("3",)], "tweet_id string"))
    publish.publish_all(spark, lines_df(spark, {DAY1: FILES[DAY1]}), scratch + "/left")
    assert _stored(spark, scratch) == _stored(spark, scratch + "/left")


def test_deleted_tweets_leave_every_table(spark, scratch):
    big = "1" * 50
    files = {DAY1: FILES[DAY1] + [post(int(big), 8, "x", "b"), post("", 8, "x")], DAY2: FILES[DAY2] + [post(1, 7, "old", "a")]}
    notices = ['{"delete":{"status":{"id":1}}}', '{"delete":{"status":{"id":"404"}}}', '{"delete":{"status":{"id":[3]}}}',
               '{"delete":{"status":{"id":%s}}}' % big, '{"delete":{"status":{"id":2}}} x', '{"delete":7}', ""]
    ids = ingest.deleted_tweet_ids(lines_df(spark, {DAY3: notices}))
    assert rows(ids) == sorted([("1",), ("404",), (big,)], key=repr)
    publish.publish_all(spark, lines_df(spark, files), scratch)
    left = publish.remove_tweets(spark, scratch, ids)
    assert sorted(r["tweet_id"] for r in left.collect()) == ["", "2", "3"]
    tables = _all(spark, scratch)
    assert tables["user_activity"] == [("7", "new", dt.date(2020, 3, 2), 1), ("8", "x", dt.date(2020, 3, 1), 2)]
    assert tables["top_hashtags"] == [(0, "a", 1), (1, "b", 1)]


def test_jobs_read_daily_files_and_stored_tweets(spark, scratch):
    for name, lines in FILES.items():
        with open(os.path.join(scratch, name), "w") as out:
            out.write("\r\n".join(lines))
    expected = [("7", "new", dt.date(2020, 3, 2), 2), ("8", "x", dt.date(2020, 3, 1), 1)]
    assert rows(jobs.user_activity(spark, scratch)) == expected
    publish.ingest_to_tables(spark, jobs.lines(spark, scratch), scratch + "/stored")
    assert rows(jobs.user_activity(spark, scratch + "/stored")) == expected
    with pytest.raises(Exception, match="tweet_03_03_2020"):
        read_days(spark, scratch, [dt.date(2020, 3, 3)])


def test_a_stopped_publish_is_continued(spark, scratch):
    publish.publish_all(spark, lines_df(spark, FILES), scratch)
    before = _all(spark, scratch)
    new = {DAY1: FILES[DAY1], DAY3: [post(9, 9, "z", "c"), "damaged"]}
    publish.publish_all(spark, lines_df(spark, new), scratch + "/right")
    started = []

    def stop_at(*names):
        def starting(name):
            started.append(name)
            if name in names:
                raise RuntimeError(name)
        return starting

    def run(files, *names):
        started.clear()
        publish.publish_all(spark, lines_df(spark, files), scratch, resumable=True, starting=stop_at(*names))

    with pytest.raises(RuntimeError):
        run(new, "top_hashtags", "daily_top_hashtags")
    assert _all(spark, scratch) == before
    with pytest.raises(RuntimeError):
        run(new, "daily_top_hashtags")
    assert sorted(started) == ["daily_top_hashtags", "top_hashtags"]
    # Other lines reuse nothing, and leave the stopped run as it is.
    run(FILES)
    assert len(started) == 12 and _all(spark, scratch) == before
    run(new)
    assert started == ["daily_top_hashtags"]
    assert _all(spark, scratch) == _all(spark, scratch + "/right")
    run(new)  # a finished run is not continued
    assert len(started) == 12


@pytest.mark.parametrize("split_bytes", ["100", "128m"])
def test_bad_lines_are_numbered_in_their_file(spark, scratch, split_bytes):
    good = post(1, 7, "x", "a")
    texts = {DAY1: f"{good}\nbad 1\r\n\r{good}\rbad 2\n\n" + f"{good}\n" * 40 + "bad 3", DAY2: "bad 1\n" * 30, DAY3: ""}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", newline="") as out:
            out.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = rows(ingest.locate_bad_lines(spark, scratch + "/*.nljson"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = []
    for name, text in texts.items():
        lines = re.split("\r\n|\r|\n", text)
        want += [(name, i, line, "unparsed" if line else "blank") for i, line in enumerate(lines, 1)
                 if line != good and (line or i < len(lines))]
    assert found == sorted(want, key=repr)
