"""Typed Parquet tables in a folder, published as whole versions.

Every write goes to a folder of its own. A small ``versions`` table, written
last, says which folders make up each table, so readers see either all tables
of a publishing run or none of them, and a stopped run changes nothing. Folders
of superseded versions stay until the store's own retention removes them. One
publisher at a time may write to a root.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import segments
from tagloom.schemas import PUBLISHED

_SEGMENT = "segment bigint, first_position bigint, n_items bigint, items array<string>"

# Column layouts of stored tables, so empty tables read back with their schema.
SCHEMAS = {
    **PUBLISHED,
    "hashtag_counts": "hashtag string, n_uses bigint, last_day date",
    "daily_hashtag_counts": "day date, hashtag string, n_uses bigint",
    "user_hashtag_segments": f"user_id string, {_SEGMENT}",
    "hashtag_user_segments": f"hashtag string, {_SEGMENT}",
    "user_hashtag_counts": "user_id string, hashtag string, n_uses bigint",
    "hashtag_user_counts": "hashtag string, user_name string, n_uses bigint",
    "daily_user_names": "day date, user_id string, user_name string, n_tweets bigint",
    "days": "day date, n_tweets bigint",
    "tweets": "tweet_id string, day date, lang string, user_id string, user_name string, hashtags array<string>",
    "quarantine": "file_name string, line_no bigint, line string, reason string",
}

# Tables are written in the order of their key, so each file covers a range of
# keys and a lookup skips the others. Per-day tables have a folder for each day.
SORT = {
    "user_activity": ["user_id"],
    "language_activity": ["lang"],
    "user_hashtag_segments": ["user_id", "segment"],
    "hashtag_user_segments": ["hashtag", "segment"],
    "top_hashtags": ["rank"],
    "daily_top_hashtags": ["day", "rank"],
    "hashtag_counts": ["hashtag"],
    "daily_hashtag_counts": ["day", "hashtag"],
    "user_hashtag_counts": ["user_id", "hashtag"],
    "hashtag_user_counts": ["hashtag", "user_name"],
    "daily_user_names": ["day", "user_id", "user_name"],
    "days": ["day"],
}
BY_DAY = {"daily_top_hashtags", "daily_hashtag_counts", "daily_user_names"}

# Published lists are stored in segments and joined when they are read as tables.
LISTS = {
    "user_hashtags": ("user_hashtag_segments", "user_id", "hashtags"),
    "hashtag_users": ("hashtag_user_segments", "hashtag", "user_names"),
}

_VERSIONS = "version bigint, table_name string, folder string"


def new_folder(kind: str) -> str:
    """A fresh folder, relative to a root, for one write of ``kind``."""
    return f"{kind}/run={uuid.uuid4()}"


def day_folders(written: DataFrame, folder: str) -> list[str]:
    """The day folders under ``folder``; days are few, and only they are collected."""
    return [f"{folder}/day={r['day']}" for r in written.select("day").distinct().orderBy("day").collect()]


def stage_table(df: DataFrame, root: str, name: str) -> list[str]:
    """Write ``df`` as the table ``name`` without publishing it; returns its folders."""
    folder = new_folder(name)
    writer = df.orderBy(*SORT[name]).write.mode("errorifexists")
    if name not in BY_DAY:
        writer.parquet(os.path.join(root, folder))
        return [folder]
    writer.partitionBy("day").parquet(os.path.join(root, folder))
    written = df.sparkSession.read.schema(SCHEMAS[name]).parquet(os.path.join(root, folder))
    return day_folders(written, folder)


def read_folders(spark: SparkSession, root: str, name: str, folders: list[str]) -> DataFrame:
    """The rows of some folders of a table, with its declared columns."""
    schema = spark.createDataFrame([], SCHEMAS[name])
    if not folders:
        return schema
    base = os.path.join(root, folders[0].split("/")[0])
    paths = [os.path.join(root, folder) for folder in folders]
    return spark.read.schema(schema.schema).option("basePath", base).parquet(*paths).select(*schema.columns)


def current_folders(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """The newest complete version under ``root`` and each table's folders; version 0 is empty."""
    path = os.path.join(root, "versions")
    if not exists(spark, path):
        return 0, {}
    versions = spark.read.schema(_VERSIONS).parquet(path)
    newest = versions.agg(F.max("version")).first()[0] or 0
    tables: dict[str, list[str]] = {}
    for row in versions.where(F.col("version") == newest).collect():
        tables.setdefault(row["table_name"], []).extend([row["folder"]] if row["folder"] else [])
    return newest, {name: sorted(folders) for name, folders in tables.items()}


def publish_folders(spark: SparkSession, root: str, changed: dict[str, list[str]], dropped: tuple[str, ...] = ()) -> None:
    """Make ``changed`` the current folders of its tables, all at once; other tables stay."""
    version, tables = current_folders(spark, root)
    tables = {name: folders for name, folders in tables.items() if name not in dropped} | changed
    rows = [(version + 1, name, folder) for name, folders in tables.items() for folder in folders or [None]]
    # A single file, so a version appears whole.
    spark.createDataFrame(rows, _VERSIONS).coalesce(1).write.mode("append").parquet(os.path.join(root, "versions"))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Tables of the newest version. Raises ``ValueError`` for one never published."""
    _, tables = current_folders(spark, root)
    missing = [name for name in names if stored_as(name) not in tables]
    if missing:
        raise ValueError(f"not published under {root}: {', '.join(missing)}")
    found = {name: read_folders(spark, root, stored_as(name), tables[stored_as(name)]) for name in names}
    return {name: _whole_lists(df, name) if name in LISTS else df for name, df in found.items()}


def stored_as(name: str) -> str:
    """The stored table that holds the rows of a published one."""
    return LISTS[name][0] if name in LISTS else name


def _whole_lists(stored: DataFrame, name: str) -> DataFrame:
    _, key, items = LISTS[name]
    columns = [column.split()[0] for column in PUBLISHED[name].split(", ")]
    return segments.joined(stored, key, items).select(*columns)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the newest version."""
    return read_tables(spark, root, [name])[name]


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
