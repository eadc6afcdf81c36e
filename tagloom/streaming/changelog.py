"""Tables kept current by streaming queries, stored as per-batch change sets.

A streaming aggregation in update mode emits, for every micro-batch, the new
running value of each key it touched. Each batch's rows are written to their
own folder ``batch_id=<n>`` with an overwrite, so replaying a batch after a
restart rewrites exactly the same folder: no loss, no double counting. The
current table is the row of the highest batch id per key, one keyed reduction
on read. Nothing is ever updated in place.

``compact`` bounds the read cost of a long-running table without deleting
anything: it writes the current values as of a batch into a snapshot folder
beside the table, and ``read_latest`` then reads the newest snapshot plus the
batches after it only (a partition filter on ``batch_id``). Older batch
folders are no longer read and can be retired by the storage's own retention.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.plans.store import exists


def write_batch(df: DataFrame, batch_id: int, out_dir: str, *folders: str) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt.

    Readers that filter on the columns named in ``folders`` open only what they need."""
    df.write.mode("overwrite").partitionBy(*folders).parquet(os.path.join(out_dir, f"batch_id={batch_id}"))


def _rows(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    full = f"{schema}, batch_id bigint"
    if not exists(spark, out_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(out_dir)


def read_appended(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All rows of an append-only per-batch table, without the batch column."""
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return _rows(spark, out_dir, schema).select(*names)


def _snapshots_dir(out_dir: str) -> str:
    return out_dir.rstrip("/") + "_snapshots"


def _newest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    root = _snapshots_dir(out_dir)
    if not exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[len("upto="):]))
    return max(done) if done else None


def _latest(rows: DataFrame, schema: str, keys: list[str]) -> DataFrame:
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    values = [n for n in names if n not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*names)


def _since_snapshot(spark: SparkSession, out_dir: str, schema: str, upto_batch: int | None = None) -> DataFrame:
    """Rows of the newest complete snapshot (as batch ``upto``) and of the batches after it."""
    rows = _rows(spark, out_dir, schema)
    if upto_batch is not None:
        rows = rows.where(F.col("batch_id") <= F.lit(upto_batch))
    upto = _newest_snapshot(spark, out_dir)
    if upto is None:
        return rows
    snap = spark.read.schema(schema).parquet(os.path.join(_snapshots_dir(out_dir), f"upto={upto}"))
    return snap.withColumn("batch_id", F.lit(upto).cast("bigint")).unionByName(rows.where(F.col("batch_id") > F.lit(upto)))


def read_latest(spark: SparkSession, out_dir: str, schema: str, keys: list[str]) -> DataFrame:
    """The current value of every key: its row from the latest batch that
    touched it, starting from the newest complete snapshot if there is one."""
    return _latest(_since_snapshot(spark, out_dir, schema), schema, keys)


def compact(spark: SparkSession, out_dir: str, schema: str, keys: list[str]) -> int | None:
    """Write the current values as a snapshot up to the newest batch present.

    Returns the batch id the snapshot covers (None for an empty table).
    Readers use a snapshot only once it is complete (``_SUCCESS``), so an
    interrupted compaction leaves reads unchanged, and rerunning it rewrites
    the same snapshot.
    """
    if not exists(spark, out_dir):
        return None
    newest = _rows(spark, out_dir, schema).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    target = os.path.join(_snapshots_dir(out_dir), f"upto={newest}")
    if not exists(spark, os.path.join(target, "_SUCCESS")):
        _latest(_since_snapshot(spark, out_dir, schema, newest), schema, keys).write.mode("overwrite").parquet(target)
    return newest
