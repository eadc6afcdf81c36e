"""Spark session settings suited to the jobs of this library."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution (partition
# coalescing and skew splitting at run time) and per-day top-k pushed below the
# shuffle for rankings as deep as 10,000 rows.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
}


# Additional settings for a large cluster reading the whole archive (on the
# order of 100 TB of lines and thousands of cores): 256 MB input splits, a wide
# shuffle that adaptive execution coalesces to about 256 MB per partition and
# splits further when one key is hot, a RocksDB state store for the streaming
# aggregates, and output files written at the advisory size.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tagloom",
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create or reuse a session with the job settings applied (and the
    cluster profile with ``cluster=True``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    profile = {**JOB_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**profile, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the job settings to an existing session (runtime-modifiable keys only)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its
    own; a cluster session without one is an error, since a folder local to
    one machine would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if value:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
        return value
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="tagloom-")
    sc.setCheckpointDir(value)
    return value


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written as Parquet to a new folder under the session's shared
    checkpoint folder and read back, so that lost executors cost no more than
    reading it again."""
    path = os.path.join(shared_dir(table.sparkSession), f"{name}-{uuid.uuid4().hex}")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
