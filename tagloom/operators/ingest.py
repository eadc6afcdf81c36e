"""Ingest: raw lines to the canonical ``tweets`` table, plus its side outputs.

Every line is parsed exactly once (see ``tagloom.functions.tweet_json``). Valid
records become typed rows; the rest are kept apart with the reason they were
dropped, so the two outputs partition the input exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagloom.functions.days import as_date
from tagloom.functions.tweet_json import BAD_TYPE, NO_USER, is_text_or_number, parse_records
from tagloom.schemas import TWEET_COLUMNS
from tagloom.session import stored
from tagloom.sources.lines import day_range, file_day, read_placed_lines, require_days, select_days


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each line with its file day and parse result in a ``rec`` struct column.

    The line is parsed once; the filter, the projections and the aggregates
    all read the one ``rec`` result.
    """
    dated = lines.select("file_name", "line_no", "line", file_day(F.col("file_name")).alias("day"))
    return parse_records(dated, "line")


def _tweet_row(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = [
        F.col("rec.tweet_id").alias("tweet_id"),
        F.col("day"),
        F.col("rec.lang").alias("lang"),
        F.col("rec.user_id").alias("user_id"),
        F.col("rec.user_name").alias("user_name"),
        F.col("rec.hashtags").alias("hashtags"),
    ]
    cols += [F.col(f"rec.{c}").alias(c) for c in (extra or [])]
    return parsed.where(F.col("rec.reason").isNull()).select(*cols)


def ingest_tweets(lines: DataFrame) -> DataFrame:
    """One typed row per valid line: tweet_id, day, lang, user_id, user_name, hashtags.

    Repeated lines give repeated rows; the day always comes from the file name.
    """
    return _tweet_row(parse_lines(lines))


def ingest_tweets_with_created_at(lines: DataFrame) -> DataFrame:
    """``ingest_tweets`` plus the record's ``created_at`` text (null when absent)."""
    return _tweet_row(parse_lines(lines), extra=["created_at"])


def ingest_tweets_with_followers(lines: DataFrame) -> DataFrame:
    """``ingest_tweets`` plus the author's follower count (null when unknown)."""
    return _tweet_row(parse_lines(lines), extra=["followers"])


def deleted_tweet_ids(lines: DataFrame) -> DataFrame:
    """The ids named by deletion notices, objects with a text or number at ``delete.status.id``."""
    reason = F.col("rec.reason")
    objects = parse_lines(lines).where(reason.isNull() | reason.isin(NO_USER, BAD_TYPE))
    named = F.try_variant_get(F.try_parse_json("line"), "$.delete.status.id", "variant")
    written = F.from_json("line", "delete struct<status:struct<id:string>>")["delete"]["status"]["id"]
    return objects.where(named.isNotNull() & is_text_or_number(named)).select(written.alias("tweet_id")).where(
        "tweet_id IS NOT NULL"
    )


def ingest_day_range(lines: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """``ingest_tweets`` over the files of a closed range of days only.

    Raises ``ValueError`` when a requested day has no file. Lines of other files
    are never parsed, whatever their records claim as creation date.
    """
    days = day_range(as_date(first_day), as_date(last_day))
    require_days(lines, days)
    return ingest_tweets(select_days(lines, days))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every line ingest drops, unchanged, with the first reason that applies."""
    return (
        parse_lines(lines)
        .where(F.col("rec.reason").isNotNull())
        .select("file_name", "line_no", "line", F.col("rec.reason").alias("reason"))
    )


def locate_bad_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of raw daily files that ingest drops, with its number in its file.

    ``file_line`` counts all lines from 1; a line ends at LF, CR or CRLF. Files are read in
    splits of any size. What is kept of a good line is only its place, so that lines
    can be counted for each split; a file's earlier splits then tell where one begins.
    """
    read = read_placed_lines(spark, paths)
    parsed = parse_records(read.withColumn("day", file_day(F.col("file_name"))), "line")
    reason = F.col("rec.reason")
    placed = stored(parsed.select(
        "file_path", "file_name", "split", "place", reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line"),
    ), "placed-lines")
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n_lines")).select(
        "file_path", "split", (F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.where("reason IS NOT NULL").join(begins, ["file_path", "split"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("file_line"), "line", "reason")


def ingest_file_report(lines: DataFrame) -> DataFrame:
    """Per daily file: lines read, tweets kept, lines dropped, tweets with
    hashtags and distinct tweet ids among the kept rows."""
    parsed = parse_lines(lines).select(
        "file_name",
        "day",
        F.col("rec.reason").isNull().alias("valid"),
        F.col("rec.tweet_id").alias("tweet_id"),
        F.size(F.col("rec.hashtags")).alias("n_tags"),
    )
    return parsed.groupBy("file_name", "day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("valid")).alias("n_valid"),
        F.count_if(~F.col("valid")).alias("n_dropped"),
        F.count_if(F.col("valid") & (F.col("n_tags") > 0)).alias("n_with_hashtags"),
        F.count_distinct(F.col("tweet_id")).alias("n_distinct_tweet_ids"),
    )


def parsed_for_reuse(lines: DataFrame) -> DataFrame:
    """The parse result in the compact form worth keeping for several outputs:
    the raw text is kept only on dropped lines, which are the only ones whose
    text any output needs."""
    return parse_lines(lines).select(
        "file_name", "line_no", "day", "rec", F.when(F.col("rec.reason").isNotNull(), F.col("line")).alias("line")
    )


def split_valid_and_quarantined(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both ingest outputs over one parse of the same lines."""
    parsed = parse_lines(lines)
    tweets = _tweet_row(parsed)
    bad = parsed.where(F.col("rec.reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("rec.reason").alias("reason")
    )
    return tweets, bad


def canonical(tweets: DataFrame) -> DataFrame:
    """Just the canonical tweet columns, in order."""
    return tweets.select(*TWEET_COLUMNS)
