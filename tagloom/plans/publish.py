"""Publishing the six result tables: in full, one by one, or a day at a time.

Lines are parsed once, into a columnar copy that holds the canonical tweets and
the quarantined lines; every table is computed from the tweets in it. A run's
tables become visible together, once all of them are written (see ``store``).

Besides the six tables a published state keeps the full hashtag counts by day, by
user and by author name, their totals, the users' names by day, and the list of
included ``days``, so a new day is added to complete counts, and only once. A day
that changes later is taken out of the counts and added anew, without a look at the
tweets of other days. Lists are built from the counts in segments, which lookups
read, and are never taken apart again.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import aggregates as agg
from tagloom.operators import ingest as ing
from tagloom.operators import merges, segments
from tagloom.operators.rankings import daily_top_hashtags, top_hashtags
from tagloom.plans import store
from tagloom.plans.journal import Journal, input_digest
from tagloom.schemas import PUBLISHED, RANKING_DEPTH

# Independent table writes submitted at once.
_CONCURRENT_WRITES = 4

# The column that holds or implies how many tweets or uses a row stands for.
_COUNTED = {
    "user_activity": "n_tweets", "language_activity": "n_tweets", "user_hashtags": "size(hashtags)",
    "hashtag_users": "n_uses", "top_hashtags": "n_uses", "daily_top_hashtags": "n_uses",
}


def result_tables(tweets: DataFrame, k: int = RANKING_DEPTH) -> dict[str, DataFrame]:
    """The six published tables plus the state kept for adding days."""
    occurrences = agg.hashtag_occurrences(tweets)
    daily = agg.daily_hashtag_counts(occurrences)
    totals = merges.hashtag_totals_from_daily(daily)
    return {
        "user_activity": agg.user_activity(tweets),
        "language_activity": agg.language_activity(tweets),
        "user_hashtags": agg.user_hashtags(tweets),
        "hashtag_users": agg.hashtag_users(tweets),
        "top_hashtags": top_hashtags(totals.select("hashtag", "n_uses"), k),
        "daily_top_hashtags": daily_top_hashtags(daily, k),
        "hashtag_counts": totals,
        "daily_hashtag_counts": daily,
        "user_hashtag_counts": agg.user_hashtag_counts(occurrences),
        "hashtag_user_counts": agg.hashtag_user_counts(occurrences),
        "daily_user_names": agg.daily_user_names(tweets),
        "days": tweets.groupBy("day").agg(F.count(F.lit(1)).alias("n_tweets")),
    }


def _stage(
    tables: dict[str, DataFrame], root: str, journal: Journal | None = None, starting: Callable[[str], None] | None = None
) -> dict[str, list[str]]:
    """Write independent tables as concurrent Spark jobs, so that the tasks of
    several small jobs fill the cluster together. The first failure is raised.
    Tables that the journal has are left as they are."""
    def stage(name: str, df: DataFrame) -> list[str]:
        if journal and name in journal.finished:
            return journal.finished[name]
        if starting:
            starting(name)
        folders = store.stage_table(df, root, name)
        if journal:
            journal.note(name, folders)
        return folders

    with ThreadPoolExecutor(max_workers=_CONCURRENT_WRITES) as pool:
        staged = {name: pool.submit(stage, name, df) for name, df in tables.items()}
        return {name: folders.result() for name, folders in staged.items()}


def _stage_results(
    spark: SparkSession, tweets: DataFrame, root: str, k: int,
    journal: Journal | None = None, starting: Callable[[str], None] | None = None,
) -> dict[str, list[str]]:
    """Write all result tables. Totals, rankings and lists are derived from the
    written counts instead of counting the tweets again."""
    tables = result_tables(tweets, k)
    for name in ("user_activity", "hashtag_counts", "top_hashtags", "daily_top_hashtags", *store.LISTS):
        del tables[name]
    staged = _stage(tables, root, journal, starting)
    daily = store.read_folders(spark, root, "daily_hashtag_counts", staged["daily_hashtag_counts"])
    staged |= _stage(_totals_from_days(spark, root, staged), root, journal, starting)
    return staged | _stage_from_counts(
        spark, root, staged, k, {"daily_top_hashtags": daily_top_hashtags(daily, k)}, journal, starting)


def _totals_from_days(spark: SparkSession, root: str, staged: dict[str, list[str]]) -> dict[str, DataFrame]:
    """The totals that also say what was last: they are made from all days' counts."""
    daily, names = (store.read_folders(spark, root, name, staged[name]) for name in ("daily_hashtag_counts", "daily_user_names"))
    return {"hashtag_counts": merges.hashtag_totals_from_daily(daily), "user_activity": agg.user_activity_from_names(names)}


def _stage_from_counts(
    spark: SparkSession, root: str, staged: dict[str, list[str]], k: int, others: dict[str, DataFrame] | None = None,
    journal: Journal | None = None, starting: Callable[[str], None] | None = None,
) -> dict[str, list[str]]:
    """The overall ranking and the lists, from the written counts, along with other tables."""
    totals, by_user, by_name = (
        store.read_folders(spark, root, name, staged[name])
        for name in ("hashtag_counts", "user_hashtag_counts", "hashtag_user_counts")
    )
    return _stage({
        "top_hashtags": top_hashtags(totals.select("hashtag", "n_uses"), k),
        "user_hashtag_segments": segments.segmented(by_user, "user_id", "hashtag"),
        "hashtag_user_segments": segments.segmented(by_name, "hashtag", "user_name"),
    } | (others or {}), root, journal, starting)


def _stage_lines(spark: SparkSession, lines: DataFrame, root: str) -> dict[str, list[str]]:
    """Parse ``lines`` once and write the result where it is parsed, without a
    shuffle. Tweets and dropped lines get folders of their own for each day."""
    folder = store.new_folder("ingest")
    path = os.path.join(root, folder)
    parsed = ing.parsed_for_reuse(lines)
    kept = ["tweet_id", "lang", "user_id", "user_name", "hashtags"]
    parsed.select(
        *[F.col(f"rec.{c}").alias(c) for c in kept], "file_name", "line_no", "line",
        F.col("rec.reason").alias("reason"), F.col("rec.reason").isNull().alias("valid"), "day",
    ).write.partitionBy("valid", "day").parquet(path)
    written = spark.read.schema("valid boolean, day date").parquet(path)
    return {
        "tweets": store.day_folders(written.where("valid"), f"{folder}/valid=true"),
        "quarantine": store.day_folders(written.where("NOT valid"), f"{folder}/valid=false"),
    }


def ingest_to_tables(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Replace the canonical ``tweets`` and the ``quarantine`` table under ``root``."""
    store.publish_folders(spark, root, _stage_lines(spark, lines, root), dropped=("days",))


def publish_all(
    spark: SparkSession, lines: DataFrame, root: str, k: int = RANKING_DEPTH,
    resumable: bool = False, starting: Callable[[str], None] | None = None,
) -> DataFrame:
    """Ingest ``lines`` once and replace all tables under ``root`` together.

    A ``resumable`` publish keeps a journal of its finished tables. If it stops, the next
    resumable one over the same lines goes on from there; if a line has changed, all are
    made anew. The comparison costs one more read of the lines, without parsing them.
    ``starting`` is called with the name of each table before it is written.

    Returns ``(table_name, n_rows)`` for the six tables.
    """
    journal = Journal(spark, root, input_digest(lines, k)) if resumable else None
    staged = {name: journal.finished[name] for name in ("tweets", "quarantine") if journal and name in journal.finished}
    if len(staged) < 2:
        staged = _stage_lines(spark, lines, root)
        if journal:
            for name, folders in staged.items():
                journal.note(name, folders)
    tweets = store.read_folders(spark, root, "tweets", staged["tweets"])
    store.publish_folders(spark, root, staged | _stage_results(spark, tweets, root, k, journal, starting))
    if journal:
        journal.close()
    return published_sizes(spark, root)


def publish_tables(
    spark: SparkSession, tweets: DataFrame, root: str, names: Iterable[str] = tuple(PUBLISHED), k: int = RANKING_DEPTH
) -> None:
    """Recompute the named result tables from ``tweets`` and replace only those.

    Raises ``ValueError`` for an unknown name before anything is written. The
    tables may then cover different days, so no day can be added to them until
    ``publish_all`` has run again.
    """
    names = list(names)
    unknown = sorted(set(names) - set(PUBLISHED))
    if unknown:
        raise ValueError("unknown table(s): " + ", ".join(unknown))
    occurrences = agg.hashtag_occurrences(tweets)
    tables = result_tables(tweets, k) | {
        "user_hashtag_segments": segments.segmented(agg.user_hashtag_counts(occurrences), "user_id", "hashtag"),
        "hashtag_user_segments": segments.segmented(agg.hashtag_user_counts(occurrences), "hashtag", "user_name"),
    }
    store.publish_folders(
        spark, root, _stage({name: tables[name] for name in map(store.stored_as, names)}, root), dropped=("days",))


def _included_days(spark: SparkSession, root: str) -> set[dt.date]:
    return {r["day"] for r in store.read_table(spark, root, "days").select("day").collect()}


def incremental_publish_day(spark: SparkSession, root: str, new_lines: DataFrame, k: int = RANKING_DEPTH) -> DataFrame:
    """Add newly arrived day(s) to the tables published under ``root``.

    Stored totals and new counts are merged; per-day tables only gain the new
    days' folders. All tables change together. Raises ``ValueError`` if a day
    is already included.
    """
    _, current = store.current_folders(spark, root)
    included = _included_days(spark, root)
    staged = _stage_lines(spark, new_lines, root)
    new = store.read_folders(spark, root, "tweets", staged["tweets"])
    repeated = sorted(included & {r["day"] for r in new.select("day").distinct().collect()})
    if repeated:
        raise ValueError("day(s) already included: " + ", ".join(str(d) for d in repeated))
    fresh = result_tables(new, k)
    old = store.read_tables(spark, root, fresh)
    merged = {
        "user_activity": merges.merge_user_activity,
        "language_activity": merges.merge_language_activity,
        "user_hashtag_counts": merges.merge_counts,
        "hashtag_user_counts": merges.merge_counts,
        "hashtag_counts": merges.merge_hashtag_counts,
        "days": DataFrame.unionByName,
    }
    written = _stage({name: merge(old[name], fresh[name]) for name, merge in merged.items()}, root)
    added = staged | _stage({name: fresh[name] for name in store.BY_DAY}, root)
    written |= {name: current[name] + folders for name, folders in added.items()}
    store.publish_folders(spark, root, written | _stage_from_counts(spark, root, written, k))
    return published_sizes(spark, root)


def republish_day(spark: SparkSession, root: str, day: dt.date, lines: DataFrame, k: int = RANKING_DEPTH) -> DataFrame:
    """Replace one published day by the lines of its corrected file.

    Of the other days neither raw files nor tweets are read. Applying a correction
    twice changes nothing. Raises ``ValueError`` for a day never published or lines
    of another day.
    """
    if day not in _included_days(spark, root):
        raise ValueError(f"day {day} was never published")
    staged = _stage_lines(spark, lines, root)
    if any(not folder.endswith(f"/day={day}") for folders in staged.values() for folder in folders):
        raise ValueError(f"the corrected file holds lines of other days than {day}")
    _replace_days(spark, root, [day], staged, k)
    return published_sizes(spark, root)


def _replace_days(spark: SparkSession, root: str, days: list[dt.date], staged: dict[str, list[str]], k: int) -> None:
    """Publish the ``staged`` tweets (and dropped lines) of ``days`` in place of the stored ones.

    Plain counts lose what the old tweets of these days added and gain what the new ones
    do. Names and last days cannot be subtracted; they come from the counts of all days.
    """
    _, current = store.current_folders(spark, root)
    changed = tuple(f"/day={day}" for day in days)
    replaced = [folder for folder in current["tweets"] if folder.endswith(changed)]
    before, after = (
        result_tables(store.read_folders(spark, root, "tweets", folders), k) for folders in (replaced, staged["tweets"])
    )
    by_day = staged | _stage({name: after[name] for name in store.BY_DAY}, root)
    written = {
        name: [folder for folder in current[name] if not folder.endswith(changed)] + folders for name, folders in by_day.items()
    }
    counted = {"language_activity": "n_tweets", "user_hashtag_counts": "n_uses", "hashtag_user_counts": "n_uses", "days": "n_tweets"}
    stored = store.read_tables(spark, root, counted)
    written |= _stage({
        name: merges.replace_counts(stored[name], before[name], after[name], count) for name, count in counted.items()
    } | _totals_from_days(spark, root, written), root)
    store.publish_folders(spark, root, written | _stage_from_counts(spark, root, written, k))


def remove_tweets(spark: SparkSession, root: str, tweet_ids: DataFrame, k: int = RANKING_DEPTH) -> DataFrame:
    """Remove every copy of the tweets named in ``tweet_ids`` from the stored
    tweets and from all result tables; returns the tweets that stay.

    Tweets without an id always stay. Only days that lose a tweet are written again. Where
    the result tables may cover different days, all are made anew.
    """
    named = tweet_ids.select("tweet_id").where(F.col("tweet_id") != F.lit("")).distinct()
    folder = store.new_folder("ingest") + "/valid=true"
    path = os.path.join(root, folder)
    tweets = store.read_table(spark, root, "tweets")
    days = [r["day"] for r in tweets.join(named, "tweet_id", "left_semi").select("day").distinct().collect()]
    tweets.where(F.col("day").isin(days)).join(named, "tweet_id", "left_anti").hint("rebalance", "day").write.partitionBy(
        "day"
    ).parquet(path)
    staged = {"tweets": store.day_folders(spark.read.schema("day date").parquet(path), folder)}
    _, current = store.current_folders(spark, root)
    if "days" in current:
        _replace_days(spark, root, days, staged, k)
    else:
        changed = tuple(f"/day={day}" for day in days)
        staged["tweets"] += [kept for kept in current["tweets"] if not kept.endswith(changed)]
        left = store.read_folders(spark, root, "tweets", staged["tweets"])
        store.publish_folders(spark, root, staged | _stage_results(spark, left, root, k))
    return store.read_table(spark, root, "tweets")


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six published tables under ``root``."""
    return store.read_tables(spark, root, PUBLISHED)


def published_sizes(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, n_rows)`` of the six published tables."""
    tables = read_published(spark, root)
    with ThreadPoolExecutor(max_workers=_CONCURRENT_WRITES) as pool:
        sizes = list(pool.map(lambda name: tables[name].count(), PUBLISHED))
    return spark.createDataFrame(list(zip(PUBLISHED, sizes)), "table_name string, n_rows bigint")


def published_report(spark: SparkSession, root: str) -> DataFrame:
    """Per published table its rows and the tweets or hashtag uses they stand for."""
    report = None
    for name, df in read_published(spark, root).items():
        row = df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(F.expr(_COUNTED[name])), F.lit(0)).cast("bigint").alias("n_counted"),
        )
        report = row if report is None else report.unionByName(row)
    return report
