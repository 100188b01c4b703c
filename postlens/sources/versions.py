"""Tables written once per micro-batch, for exactly-once stream outputs.

A streaming job that keeps a table current writes, for micro-batch ``n``, a
new copy under ``<root>/batch=<n>/<attempt>/``. It computes that copy from the
newest complete copy of an earlier batch, never from batch ``n`` itself, so a
replayed batch (after a failure, before Spark committed it) produces the same
copy again and never reads a half-written one. A copy is complete once
Spark's commit marker ``_SUCCESS`` exists; attempts never overwrite each other
and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_PREFIX = "batch="


class VersionedTable:
    """A table with one complete copy per micro-batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def complete_copies(self) -> dict[int, str]:
        """Batch id -> path of one complete copy of it."""
        fs, root = self._fs()
        found: dict[int, str] = {}
        if not fs.exists(root):
            return found
        for batch in fs.listStatus(root):
            name = batch.getPath().getName()
            if not (batch.isDirectory() and name.startswith(BATCH_PREFIX) and name[len(BATCH_PREFIX):].isdigit()):
                continue
            for attempt in fs.listStatus(batch.getPath()):
                if attempt.isDirectory() and fs.exists(attempt.getPath().suffix("/_SUCCESS")):
                    found[int(name[len(BATCH_PREFIX):])] = attempt.getPath().toString()
                    break
        return found

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read_before(self, batch_id: int, initial: DataFrame | None = None) -> DataFrame:
        """The newest complete copy of a batch before ``batch_id``; ``initial`` (or
        an empty table) when there is none."""
        earlier = [b for b in self.complete_copies() if b < batch_id]
        if earlier:
            return self.spark.read.schema(self.schema).parquet(self.complete_copies()[max(earlier)])
        return initial if initial is not None else self.empty()

    def read_latest(self, initial: DataFrame | None = None) -> DataFrame:
        copies = self.complete_copies()
        if copies:
            return self.spark.read.schema(self.schema).parquet(copies[max(copies)])
        return initial if initial is not None else self.empty()

    def write(self, rows: DataFrame, batch_id: int) -> str:
        path = f"{self.root}/{BATCH_PREFIX}{batch_id}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        return path
