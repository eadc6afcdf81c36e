"""What an unfinished publish has already written, so that a rerun goes on from there.

Each finished table is noted in a small file of its own under ``unfinished``, with a
digest of the lines it was made from. Notes count until the run they belong to is
closed; those of other input never do.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.plans import store

_NOTE = "run string, input string, table_name string, folders array<string>"


def input_digest(lines: DataFrame, *settings: object) -> str:
    """Changes whenever a line is added, removed or altered, but not with their order."""
    line = F.xxhash64("file_name", "line_no", "line").cast("decimal(38,0)")
    found = lines.agg(F.count(F.lit(1)), F.sum(line), F.bit_xor(F.xxhash64("line", "line_no"))).first()
    return "-".join(str(part) for part in (*found, *settings))


class Journal:
    """The finished tables of the open run over some input, or of a new run."""

    def __init__(self, spark: SparkSession, root: str, digest: str):
        self.spark, self.folder, self.digest = spark, os.path.join(root, "unfinished"), digest
        notes = []
        if store.exists(spark, self.folder):
            read = spark.read.schema(_NOTE).option("recursiveFileLookup", "true").parquet(self.folder)
            notes = read.where(F.col("input") == digest).collect()  # a few rows for each run over this input
        closed = {note["run"] for note in notes if note["table_name"] is None}
        open_runs = sorted({note["run"] for note in notes} - closed)
        self.run = open_runs[0] if open_runs else uuid.uuid4().hex
        self.finished = {note["table_name"]: list(note["folders"]) for note in notes if note["run"] == self.run}

    def note(self, name: str | None, folders: list[str]) -> None:
        row = self.spark.createDataFrame([(self.run, self.digest, name, folders)], _NOTE)
        row.coalesce(1).write.parquet(os.path.join(self.folder, self.run, name or "closed"))

    def close(self) -> None:
        """The run's tables are published; a later run makes its own."""
        self.note(None, [])
