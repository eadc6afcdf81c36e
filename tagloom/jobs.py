"""Ready-to-run jobs over a data folder holding the input tables.

Each job takes a session and the folder that holds ``tweet_lines.parquet``, raw
daily files, or the tables an earlier run published (and, where a job needs them, ``user_totals.parquet``, ``hashtag_totals.parquet``
and ``page_requests.parquet``) and returns its result as a DataFrame. Jobs that
publish or keep versions write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), each run in a folder of its own.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import aggregates as agg
from tagloom.operators import graph, learning, lookups, merges, reports, sampling, segments, sketches
from tagloom.operators import ingest as ing
from tagloom.operators import rankings as rk
from tagloom.plans import cells, publish, requests, store
from tagloom.streaming import jobs as streams
from tagloom.schemas import PUBLISHED, TWEET_COLUMNS
from tagloom.functions.days import as_date
from tagloom.session import shared_dir
from tagloom.sources.lines import day_range, read_daily_files, read_line_table, require_days, select_days

# The archive covers 1-21 March 2020; incremental jobs fold the last day into the others.
FIRST_DAY = dt.date(2020, 3, 1)
LAST_DAY = dt.date(2020, 3, 21)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    root = shared_dir(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that write tables")
    return os.path.join(root, f"tagloom-{purpose}-{uuid.uuid4().hex}")


# Inputs ----------------------------------------------------------------------

def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of a folder, from its table of lines or else its daily files."""
    table = table_path(data_dir, "tweet_lines")
    if store.exists(spark, table):
        return read_line_table(spark, table)
    return read_daily_files(spark, os.path.join(data_dir, "tweet_*.nljson"))


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweets of a folder; those that an earlier run stored there are not parsed again."""
    if store.exists(spark, os.path.join(data_dir, "versions")):
        return store.read_table(spark, data_dir, "tweets")
    return ing.ingest_tweets(lines(spark, data_dir))


def _kept(df: DataFrame) -> DataFrame:
    """A small result stored once, for jobs that read it several times."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.hashtag_occurrences(tweets(spark, data_dir))


def staged_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical tweets written once to the shared checkpoint folder, for
    jobs that read them in several branches (each line is parsed once)."""
    shared_dir(spark)
    return tweets(spark, data_dir).checkpoint(eager=True)


def _user_activity(spark, data_dir):
    return agg.user_activity(tweets(spark, data_dir))


def _hashtag_counts(spark, data_dir):
    return agg.hashtag_counts(occurrences(spark, data_dir))


def _daily_counts(spark, data_dir):
    return agg.daily_hashtag_counts(occurrences(spark, data_dir))


def _tables(spark, data_dir) -> dict[str, DataFrame]:
    t = staged_tweets(spark, data_dir)
    return {k: v for k, v in publish.result_tables(t).items() if k in PUBLISHED}


# Ingest ----------------------------------------------------------------------

def _ingested(spark: SparkSession, data_dir: str, name: str, target: str | None) -> DataFrame:
    target = target or work_dir(spark, "publish")
    publish.ingest_to_tables(spark, lines(spark, data_dir), target)
    return store.read_table(spark, target, name)


def ingest_tweets(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the canonical tweets under ``target`` (a new folder by default) and read them back."""
    return _ingested(spark, data_dir, "tweets", target)


def ingest_day_range(spark: SparkSession, data_dir: str, first_day=dt.date(2020, 3, 5), last_day=dt.date(2020, 3, 11)) -> DataFrame:
    return ing.ingest_day_range(lines(spark, data_dir), first_day, last_day)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _ingested(spark, data_dir, "quarantine", target)


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.ingest_file_report(lines(spark, data_dir))


# The six results -------------------------------------------------------------

def _replaced(spark: SparkSession, data_dir: str, name: str, target: str | None) -> DataFrame:
    """Replace one published table under ``target`` (a new folder by default) and read it back."""
    target = target or work_dir(spark, "publish")
    publish.publish_tables(spark, tweets(spark, data_dir), target, [name])
    return store.read_table(spark, target, name)


def user_activity(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _replaced(spark, data_dir, "user_activity", target)


def language_activity(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _replaced(spark, data_dir, "language_activity", target)


def user_hashtags(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _replaced(spark, data_dir, "user_hashtags", target)


def hashtag_users(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _replaced(spark, data_dir, "hashtag_users", target)


def top_hashtags(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _replaced(spark, data_dir, "top_hashtags", target)


def daily_top_hashtags(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _replaced(spark, data_dir, "daily_top_hashtags", target)


# Publishing ------------------------------------------------------------------

def publish_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.publish_all(spark, lines(spark, data_dir), work_dir(spark, "publish"))


def publish_replace(spark: SparkSession, data_dir: str, first_day=FIRST_DAY, last_day=dt.date(2020, 3, 7)) -> DataFrame:
    target = work_dir(spark, "publish")
    all_lines = lines(spark, data_dir)
    publish.publish_all(spark, all_lines, target)
    days = day_range(first_day, last_day)
    require_days(all_lines, days)
    return publish.publish_all(spark, select_days(all_lines, days), target)


def publish_one_table(spark: SparkSession, data_dir: str, name: str = "user_activity", last_day=LAST_DAY) -> DataFrame:
    """Publish all days but the last, then one table over all of them, and report all six."""
    target = work_dir(spark, "publish")
    all_lines = lines(spark, data_dir)
    publish.publish_all(spark, select_days(all_lines, day_range(FIRST_DAY, last_day - dt.timedelta(days=1))), target)
    publish.publish_tables(spark, ing.ingest_tweets(all_lines), target, [name])
    return publish.published_report(spark, target)


def incremental_publish_day(spark: SparkSession, data_dir: str, new_day=LAST_DAY) -> DataFrame:
    all_lines = lines(spark, data_dir)
    earlier = day_range(FIRST_DAY, new_day - dt.timedelta(days=1))
    require_days(all_lines, earlier + [new_day])
    target = work_dir(spark, "publish")
    publish.publish_all(spark, select_days(all_lines, earlier), target)
    return publish.incremental_publish_day(spark, target, select_days(all_lines, [new_day]))


# Lookups ---------------------------------------------------------------------

def _first_value(df: DataFrame, col: str):
    row = df.select(col).first()
    return None if row is None else row[col]


def _most_active_user(ua: DataFrame) -> str | None:
    return _first_value(rk.top_k(ua.select("user_id", "n_tweets"), 1, "n_tweets", "user_id"), "user_id")


def _most_used_hashtag(counts: DataFrame) -> str | None:
    return _first_value(rk.top_k(counts.select("hashtag", "n_uses"), 1, "n_uses", "hashtag"), "hashtag")


def lookup_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most active user, and an id that cannot occur (a leading space), looked up."""
    ua = user_activity(spark, data_dir)
    top = _most_active_user(ua) or ""
    return lookups.lookup_user(ua, top).unionByName(lookups.lookup_user(ua, " " + top))


def lookup_user_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the one user's tweets reach the list: the key is filtered before grouping."""
    top = _most_active_user(_user_activity(spark, data_dir)) or ""
    counts = agg.user_hashtag_counts(occurrences(spark, data_dir).where(F.col("user_id") == F.lit(top)))
    return lookups.lookup_user_hashtags(segments.segmented(counts, "user_id", "hashtag"), top)


def language_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.language_ranking(agg.language_activity(tweets(spark, data_dir)))


def lookup_hashtag_users(spark: SparkSession, data_dir: str) -> DataFrame:
    top = _most_used_hashtag(_hashtag_counts(spark, data_dir)) or ""
    counts = agg.hashtag_user_counts(occurrences(spark, data_dir).where(F.col("hashtag") == F.lit(top)))
    return lookups.lookup_hashtag_users(segments.segmented(counts, "hashtag", "user_name"), top)


def lookup_hashtag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _kept(_hashtag_counts(spark, data_dir))
    return lookups.lookup_hashtag_count(counts, _most_used_hashtag(counts) or "")


def lookup_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return lookups.lookup_top(rk.top_hashtags(_hashtag_counts(spark, data_dir)), k)


def lookup_daily_top(spark: SparkSession, data_dir: str, day=FIRST_DAY, k: int = 20) -> DataFrame:
    """A day's ranking depends on that day's file only, so only it is read."""
    day_lines = select_days(lines(spark, data_dir), [as_date(day)])
    daily = rk.daily_top_hashtags(agg.daily_hashtag_counts(agg.hashtag_occurrences(ing.ingest_tweets(day_lines))))
    return lookups.lookup_daily_top(daily, day, k)


def _requests(spark, data_dir):
    return spark.read.parquet(table_path(data_dir, "page_requests"))


def lookup_users_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.lookup_users_batch(_requests(spark, data_dir), _user_activity(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_validation(_requests(spark, data_dir))


def answer_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    target = work_dir(spark, "publish")
    publish.publish_all(spark, lines(spark, data_dir), target)
    return requests.answer_page_requests(_requests(spark, data_dir), store.read_tables(spark, target, requests.ANSWERED_FROM))


def hashtag_request_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.hashtag_request_suggestions(_requests(spark, data_dir), _kept(_hashtag_counts(spark, data_dir)))


# Derived tables --------------------------------------------------------------

def tweets_with_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.tweets_with_hashtags(tweets(spark, data_dir))


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return occurrences(spark, data_dir)


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hashtag_counts(spark, data_dir)


def daily_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily_counts(spark, data_dir)


def user_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_hashtag_counts(occurrences(spark, data_dir))


def hashtag_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.hashtag_user_counts(occurrences(spark, data_dir))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_daily_activity(tweets(spark, data_dir))


def language_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.language_daily_activity(tweets(spark, data_dir))


# Merges ----------------------------------------------------------------------

def merge_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert March activity into the February totals, written as a new version."""
    stored = spark.read.parquet(table_path(data_dir, "user_totals"))
    merged = merges.merge_user_activity(stored, _user_activity(spark, data_dir))
    out = work_dir(spark, "user_totals")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.schema("user_id string, user_name string, last_day date, n_tweets bigint").parquet(out)


def merge_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold March counts into the published hashtag totals, written as a new version."""
    stored = spark.read.parquet(table_path(data_dir, "hashtag_totals"))
    merged = merges.merge_hashtag_counts(stored, merges.hashtag_totals_from_daily(_daily_counts(spark, data_dir)))
    out = work_dir(spark, "hashtag_totals")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.schema("hashtag string, n_uses bigint, last_day date").parquet(out)


def rerank_merged_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = spark.read.parquet(table_path(data_dir, "hashtag_totals"))
    merged = merges.merge_hashtag_counts(stored, merges.hashtag_totals_from_daily(_daily_counts(spark, data_dir)))
    return rk.top_hashtags(merged.select("hashtag", "n_uses"))


def _split(spark, data_dir, new_day=LAST_DAY):
    all_lines = lines(spark, data_dir)
    old = ing.ingest_day_range(all_lines, FIRST_DAY, new_day - dt.timedelta(days=1))
    new = ing.ingest_day_range(all_lines, new_day, new_day)
    return old, new


def merge_language_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    old, new = _split(spark, data_dir)
    return merges.merge_language_activity(agg.language_activity(old), agg.language_activity(new))


def merge_user_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    old, new = _split(spark, data_dir)
    return merges.merge_user_hashtags(agg.user_hashtags(old), agg.user_hashtags(new))


def merge_hashtag_users(spark: SparkSession, data_dir: str) -> DataFrame:
    old, new = _split(spark, data_dir)
    return merges.merge_hashtag_users(agg.hashtag_users(old), agg.hashtag_users(new))


def cumulative_daily_hashtag_counts(spark: SparkSession, data_dir: str, end_day=LAST_DAY) -> DataFrame:
    shared_dir(spark)
    return reports.cumulative_daily_hashtag_counts(_daily_counts(spark, data_dir).checkpoint(eager=True), end_day)


# Export ----------------------------------------------------------------------

def export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six tables, export them as a cells table, and read it back."""
    target = work_dir(spark, "publish")
    publish.publish_all(spark, lines(spark, data_dir), target)
    out = os.path.join(target, "cells")
    cells.export_cells(publish.read_published(spark, target)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def import_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip: export the six tables as cells, rebuild them, and report per
    table the rows rebuilt and the original rows not rebuilt exactly
    (``last_day``, absent from the cell layout, is left out of the comparison)."""
    tables = _tables(spark, data_dir)
    out = work_dir(spark, "cells")
    cells.export_cells(tables).write.mode("errorifexists").parquet(out)
    rebuilt = cells.import_cells(spark.read.parquet(out))
    result = None
    for name, df in rebuilt.items():
        cols = [c for c in tables[name].columns if c != "last_day"]
        n_rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
        missing = tables[name].select(*cols).exceptAll(df.select(*cols)).agg(F.count(F.lit(1)).alias("n_missing"))
        # Both sides are single-row aggregates, joined on a constant key.
        row = n_rows.withColumn("_k", F.lit(1)).join(missing.withColumn("_k", F.lit(1)), "_k").select(
            F.lit(name).alias("table_name"), "n_rows", "n_missing"
        )
        result = row if result is None else result.unionByName(row)
    return result


# Reports ---------------------------------------------------------------------

def dedup_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dedup_tweets(tweets(spark, data_dir))


def duplicate_tweet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_tweet_report(tweets(spark, data_dir))


def late_tweet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_tweet_report(ing.ingest_tweets_with_created_at(lines(spark, data_dir)))


def hashtag_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hashtag_case_groups(_hashtag_counts(spark, data_dir))


def hashtag_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hashtag_day_over_day(_daily_counts(spark, data_dir))


def hashtag_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hashtag_first_day(_daily_counts(spark, data_dir))


def top_hashtags_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_hashtags_by_language(occurrences(spark, data_dir))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hashtag_cooccurrence(tweets(spark, data_dir))


def hashtag_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hashtag_distinct_users(occurrences(spark, data_dir))


def user_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_distinct_hashtags(occurrences(spark, data_dir))


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_name_history(tweets(spark, data_dir))


def shared_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shared_display_names(tweets(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_users(_user_activity(spark, data_dir))


def top_users_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_users_per_hashtag(occurrences(spark, data_dir))


def hourly_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ing.ingest_tweets_with_created_at(lines(spark, data_dir))
    occ = t.select("created_at", F.explode("hashtags").alias("hashtag"))
    return reports.hourly_hashtag_counts(occ)


def user_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_top_hashtags(agg.user_hashtag_counts(occurrences(spark, data_dir)))


def hashtag_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hashtag_rank_history(rk.daily_top_hashtags(_daily_counts(spark, data_dir)))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trending_hashtags(_daily_counts(spark, data_dir), FIRST_DAY)


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    followers = reports.user_hashtag_followers(ing.ingest_tweets_with_followers(lines(spark, data_dir)))
    return reports.hashtag_reach(_kept(followers))


def influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    known = spark.read.parquet(table_path(data_dir, "hashtag_totals"))
    first_uses = reports.first_uses(ing.ingest_tweets_with_created_at(lines(spark, data_dir)), known)
    return reports.influencers(_kept(first_uses), _user_activity(spark, data_dir))


def hashtag_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hashtag_count_histogram(tweets(spark, data_dir))


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_activity_histogram(_user_activity(spark, data_dir))


# Graphs ----------------------------------------------------------------------

def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tweets(spark, data_dir)
    return graph.hashtag_communities(agg.hashtag_counts(agg.hashtag_occurrences(t)), reports.hashtag_cooccurrence(t))


def user_communities_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.user_communities_by_hashtag(agg.user_hashtag_counts(occurrences(spark, data_dir)))


def hashtag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tweets(spark, data_dir)
    return graph.hashtag_pagerank(agg.hashtag_counts(agg.hashtag_occurrences(t)), reports.hashtag_cooccurrence(t))


# Approximate answers and sampling -------------------------------------------

def approx_distinct_users_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_users_per_hashtag(occurrences(spark, data_dir))


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_users_per_day(tweets(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_hashtags(occurrences(spark, data_dir))


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_user_activity_quantiles(_user_activity(spark, data_dir))


def sample_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample_tweets(lines(spark, data_dir)).select(*TWEET_COLUMNS)


# Learned models ---------------------------------------------------------------

def language_from_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.language_from_hashtags(staged_tweets(spark, data_dir))


def hashtag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    co = reports.hashtag_cooccurrence(tweets(spark, data_dir)).checkpoint(eager=True)
    return learning.hashtag_embeddings(co)


def hashtag_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = staged_tweets(spark, data_dir)
    occ = agg.hashtag_occurrences(t)
    return learning.hashtag_topic_clusters(
        reports.hashtag_cooccurrence(t).checkpoint(eager=True), agg.hashtag_counts(occ), agg.user_hashtag_counts(occ)
    )


def hashtag_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    daily = _daily_counts(spark, data_dir).checkpoint(eager=True)
    return learning.hashtag_volume_forecast(daily, FIRST_DAY, LAST_DAY)


# Streaming -------------------------------------------------------------------

def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.line_stream(spark, os.path.join(data_dir, "tweet_lines*.parquet"))


def _stream_dirs(spark: SparkSession) -> tuple[str, str]:
    root = work_dir(spark, "stream")
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark)
    streams.stream_ingest(_line_stream(spark, data_dir), out, ckpt)
    return streams.read_stream_tweets(spark, out)


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark)
    streams.stream_hashtag_counts(_line_stream(spark, data_dir), out, ckpt)
    return streams.read_hashtag_counts(spark, out)


def stream_daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark)
    streams.stream_daily_rankings(_line_stream(spark, data_dir), out, ckpt)
    return streams.read_daily_rankings(spark, out)


def stream_user_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark)
    stored = spark.read.parquet(table_path(data_dir, "user_totals"))
    streams.stream_user_totals(_line_stream(spark, data_dir), stored, out, ckpt)
    return streams.read_user_totals(stored, out)


def stream_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark)
    streams.stream_language_counts(_line_stream(spark, data_dir), out, ckpt)
    return streams.read_language_counts(spark, out)


def stream_hourly_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark)
    streams.stream_hourly_hashtag_windows(_line_stream(spark, data_dir), out, ckpt)
    return streams.read_hourly_windows(spark, out)
