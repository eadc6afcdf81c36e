"""Structured Streaming jobs over lines arriving as files.

Every job reads a file stream of lines (``file_name, line_no, line``), parses
each line once per micro-batch, and records its progress in a checkpoint
folder, so a stopped job resumes where it left off. Aggregates use Spark's
state store (RocksDB-backed when configured by the session) and emit changed
keys per batch to per-batch folders (see ``changelog``). No watermark is set
on the totals: late lines are always counted in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import aggregates as agg
from tagloom.operators import ingest as ing
from tagloom.operators.merges import merge_user_activity
from tagloom.operators.rankings import daily_top_hashtags
from tagloom.functions.created_at import created_at_hour, created_at_timestamp, utc_instant
from tagloom.schemas import LINES, RANKING_DEPTH, TWEET_COLUMNS
from tagloom.plans.store import exists
from tagloom.streaming import changelog

TWEETS_SCHEMA = "tweet_id string, day date, lang string, user_id string, user_name string, hashtags array<string>"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw lines from Parquet files matching ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query_df: DataFrame, checkpoint: str, sink, output_mode: str = "append") -> None:
    """Run a query over everything available now, then stop."""
    spark = query_df.sparkSession
    if not spark.conf.get(_STATE_STORE_CONF, None):
        spark.conf.set(_STATE_STORE_CONF, _ROCKSDB)
    q = (
        query_df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_ingest(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append every parsed line to ``out_dir``, one folder per micro-batch, in which
    valid tweets and dropped lines lie apart."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = ing.parsed_for_reuse(batch).select(
            *[F.col(f"rec.{c}").alias(c) for c in ("tweet_id", "lang", "user_id", "user_name", "hashtags", "reason")],
            "day", "file_name", "line_no", "line", F.col("rec.reason").isNull().alias("valid"),
        )
        changelog.write_batch(parsed, batch_id, out_dir, "valid")

    _run(lines, checkpoint, sink)


def read_stream_tweets(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.read_appended(spark, out_dir, f"{TWEETS_SCHEMA}, valid boolean").where("valid").select(*TWEET_COLUMNS)


def read_stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.read_appended(spark, out_dir, f"{QUARANTINE_SCHEMA}, valid boolean").where("NOT valid").drop("valid")


def _keyed_totals(aggregated: DataFrame, out_dir: str, checkpoint: str) -> None:
    _run(aggregated, checkpoint, lambda batch, batch_id: changelog.write_batch(batch, batch_id, out_dir), "update")


def stream_hashtag_counts(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running occurrence totals per exact hashtag."""
    occ = agg.hashtag_occurrences(ing.ingest_tweets(lines))
    _keyed_totals(occ.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_uses")), out_dir, checkpoint)


def read_hashtag_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.read_latest(spark, out_dir, "hashtag string, n_uses bigint", ["hashtag"])


def stream_daily_hashtag_counts(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running full per-day counts per hashtag (days come from file names)."""
    occ = agg.hashtag_occurrences(ing.ingest_tweets(lines))
    _keyed_totals(occ.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_uses")), out_dir, checkpoint)


_DAILY_COUNTS = "day date, hashtag string, n_uses bigint"
_DAILY_RANKING = "day date, rank bigint, hashtag string, n_uses bigint"


def read_daily_top_hashtags(spark: SparkSession, out_dir: str, k: int = RANKING_DEPTH) -> DataFrame:
    """Per-day rankings computed from the running full per-day counts."""
    counts = changelog.read_latest(spark, out_dir, _DAILY_COUNTS, ["day", "hashtag"])
    return daily_top_hashtags(counts, k)


def stream_daily_rankings(lines: DataFrame, out_dir: str, checkpoint: str, k: int = RANKING_DEPTH) -> None:
    """Keep full per-day counts in ``out_dir/counts`` and a per-day ranking
    table in ``out_dir/ranking``, partitioned by day.

    Each micro-batch records its changed counts, then re-ranks only the days it
    touched, from their full counts, and replaces just those day partitions.
    Replaying a batch after a restart recomputes the same partitions, so the
    ranking table never holds a partial or doubled day.
    """
    counts_dir = os.path.join(out_dir, "counts")
    ranking_dir = os.path.join(out_dir, "ranking")
    occ = agg.hashtag_occurrences(ing.ingest_tweets(lines))
    running = occ.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_uses"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changelog.write_batch(batch, batch_id, counts_dir, "day")  # so that only touched days are read again
        # The days of one batch are few (bounded by the days its files cover).
        days = [r["day"] for r in changelog.read_appended(spark, os.path.join(counts_dir, f"batch_id={batch_id}"), _DAILY_COUNTS)
                .select("day").distinct().collect()]
        if not days:
            return
        current = changelog.read_latest(spark, counts_dir, _DAILY_COUNTS, ["day", "hashtag"]).where(F.col("day").isin(days))
        (
            daily_top_hashtags(current, k)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(ranking_dir)
        )

    _run(running, checkpoint, sink, "update")


def read_daily_rankings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained per-day ranking table."""
    ranking_dir = os.path.join(out_dir, "ranking")
    if not exists(spark, ranking_dir):
        return spark.createDataFrame([], _DAILY_RANKING)
    return spark.read.schema(_DAILY_RANKING).parquet(ranking_dir).select("day", "rank", "hashtag", "n_uses")


def stream_language_counts(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running tweet totals per language code."""
    tweets = ing.ingest_tweets(lines)
    _keyed_totals(tweets.groupBy("lang").agg(F.count(F.lit(1)).alias("n_tweets")), out_dir, checkpoint)


def read_language_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.read_latest(spark, out_dir, "lang string, n_tweets bigint", ["lang"])


def _running_user_activity(lines: DataFrame) -> DataFrame:
    return ing.ingest_tweets(lines).groupBy("user_id").agg(
        F.max(F.struct("day", "user_name")).alias("latest"), F.count(F.lit(1)).alias("n_tweets")
    ).select("user_id", F.col("latest.user_name").alias("user_name"), F.col("latest.day").alias("last_day"), "n_tweets")


def stream_user_activity(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running per-user counts with the latest day's greatest name."""
    _keyed_totals(_running_user_activity(lines), out_dir, checkpoint)


def stream_user_totals(lines: DataFrame, stored: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Upsert the stored user totals: each micro-batch saves the new totals of
    the users it changed. They are built from the unchanged ``stored`` totals and
    the stream's own running counts, so a replayed batch adds nothing twice."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = stored.join(batch.select("user_id"), "user_id", "left_semi")
        changelog.write_batch(merge_user_activity(before, batch), batch_id, out_dir)

    _run(_running_user_activity(lines), checkpoint, sink, "update")


def read_user_totals(stored: DataFrame, out_dir: str) -> DataFrame:
    """The current totals of every user, changed by the stream or not."""
    changed = read_user_activity(stored.sparkSession, out_dir)
    return changed.unionByName(stored.join(changed, "user_id", "left_anti").select(*changed.columns))


def read_user_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.read_latest(
        spark, out_dir, "user_id string, user_name string, last_day date, n_tweets bigint", ["user_id"]
    )


def stream_hourly_hashtag_windows(
    lines: DataFrame, out_dir: str, checkpoint: str, lateness: str = "2 hours"
) -> None:
    """Hourly hashtag counts by creation time, written once the stream has passed
    the end of their file's day by ``lateness``.

    Event time is the creation time kept within the file's day, so a wrong date
    in a tweet neither closes the windows of later files nor loses the tweet.
    Files that arrive after their day closed are left out, by design of the
    allowance."""
    tweets = ing.ingest_tweets_with_created_at(lines)
    created = created_at_timestamp(F.col("created_at"))
    midnight = F.unix_date("day").cast("bigint") * 86400
    seen = F.greatest(F.least(utc_instant(created), F.timestamp_seconds(midnight + 86399)), F.timestamp_seconds(midnight))
    occ = tweets.where(created.isNotNull()).select(
        seen.alias("seen"), created_at_hour(F.col("created_at")).alias("hour"), F.explode("hashtags").alias("hashtag")
    )
    windows = (
        occ.withWatermark("seen", lateness)
        .groupBy(F.window("seen", "1 day"), "hour", "hashtag")
        .agg(F.count(F.lit(1)).alias("n_uses"))
        .select("hour", "hashtag", "n_uses")
    )
    _run(windows, checkpoint, lambda batch, batch_id: changelog.write_batch(batch, batch_id, out_dir), "append")


def read_hourly_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per hour over all closed days; an hour's late tweets come with later days."""
    closed = changelog.read_appended(spark, out_dir, "hour timestamp_ntz, hashtag string, n_uses bigint")
    return closed.groupBy("hour", "hashtag").agg(F.sum("n_uses").cast("bigint").alias("n_uses"))
