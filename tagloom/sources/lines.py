"""Raw input: lines of the daily post files.

Two physical forms are supported and give the same ``(file_name, line_no, line)``
rows: a table of lines (Parquet), and a folder of daily newline-delimited JSON
files named ``tweet_DD_MM_YYYY.nljson``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.days import day_from_file_name, file_name_for_day


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines stored as a table with columns file_name, line_no, line.

    Each line is parsed where its split is read.
    """
    return spark.read.parquet(path).select("file_name", F.col("line_no").cast("bigint"), "line")


def read_daily_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of raw daily NDJSON files, one row per physical line.

    The file name comes from the scan's file metadata, so the day never depends
    on the record content. Line numbers are left null, since a split does not know how
    many lines come before it; ``read_placed_lines`` gives what they can be told from.
    """
    raw = spark.read.text(paths)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_placed_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of raw daily files with where they were read: ``file_path``, ``file_name``, the
    ``split`` of the file as the byte it begins at, a ``place`` and the ``line``.

    Places ascend by one from line to line of a split, but begin anywhere. They hold for
    one run of the scan, so store them before reading them twice.
    """
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def read_days(spark: SparkSession, folder: str, days: Iterable[dt.date]) -> DataFrame:
    """Lines of the raw daily files of the given days in ``folder``.

    Only the named files are listed and read; a missing day's file is an
    error raised by the reader.
    """
    paths = [os.path.join(folder, file_name_for_day(d)) for d in sorted(set(days))]
    return read_daily_files(spark, paths)


def day_range(first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    """Every calendar day of a closed range."""
    if first_day > last_day:
        raise ValueError(f"first_day {first_day} is after last_day {last_day}")
    return [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]


def select_days(lines: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Keep the lines of the files of the given days.

    The selection is an IN-list on ``file_name``, which Parquet scans push down
    to row-group statistics, so unrequested files are skipped rather than parsed.
    """
    names = sorted({file_name_for_day(d) for d in days})
    return lines.where(F.col("file_name").isin(names))


def require_days(lines: DataFrame, days: Iterable[dt.date]) -> None:
    """Raise if any of the days has no line at all.

    Only the distinct file names of the selection are brought back, so the
    check costs one pruned scan of a single column and returns at most one row
    per requested day.
    """
    wanted = {d for d in days}
    present = {
        r["day"]
        for r in select_days(lines, wanted)
        .select(day_from_file_name(F.col("file_name")).alias("day"))
        .distinct()
        .collect()
    }
    missing = sorted(wanted - present)
    if missing:
        raise ValueError("no input file for day(s): " + ", ".join(d.isoformat() for d in missing))


def file_day(file_name: Column) -> Column:
    """The day named by a file name, failing the job on a name without a date."""
    day = day_from_file_name(file_name)
    return F.when(day.isNotNull(), day).otherwise(
        F.raise_error(F.concat(F.lit("file name carries no day: "), file_name))
    ).cast("date")
