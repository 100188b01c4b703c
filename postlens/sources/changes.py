"""Tables of a stream kept as a log of changes, so that a micro-batch writes only the rows that it changed.

Micro-batch ``m`` appends its rows under ``<root>/from=<n>/batch=<m>/<attempt>/``. On reading, all rows of a key are
merged into one: the newest, the smallest or their sum, as the table's ``merge`` says. Now and then the merged table is
written as the base of a new folder, ``from=<m + 1>``, and later batches go there, so a reader looks at one base and
a bounded number of batches.

A batch never reads its own rows or later ones. Replaying it after a failure therefore gives the same rows again, and
of several complete attempts only one counts. Attempts never overwrite each other, and nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCHES_BETWEEN_BASES = 100


def newest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Keep each key's row of the latest batch."""
    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in (*keys, "batch")]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_newest"))
        return newest.select(*keys, *(F.col(f"_newest.{c}").alias(c) for c in rest))

    return merge


def summed_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Add up the other columns of each key, and leave out keys where all of them come to zero."""
    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in (*keys, "batch")]
        total = rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in rest))
        return total.where(" or ".join(f"{c} != 0" for c in rest))

    return merge


class ChangeLog:
    """A keyed table made of the rows that each micro-batch changed."""

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 initial: DataFrame | None = None, batches_between_bases: int = BATCHES_BETWEEN_BASES,
                 published: Collection[int] | None = None):
        """``initial`` is what the table holds before the first batch. With ``published``, other batches don't count."""
        self.published = published
        self.spark, self.root, self.merge, self.initial = spark, root.rstrip("/"), merge, initial
        self.schema = f"{schema}, batch BIGINT"
        self.between = batches_between_bases

    def _counts(self, batch_id: int) -> bool:
        return self.published is None or batch_id in self.published

    def _numbered(self, path: str, prefix: str) -> dict[int, str]:
        """Folders ``<prefix><number>`` directly under a path."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return {int(n[len(prefix):]): f"{path}/{n}" for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()}

    def _complete(self, path: str) -> str | None:
        """One complete attempt under a path, the same for every reader."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        attempts = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        done = sorted(a.toString() for a in attempts if fs.exists(a.suffix("/_SUCCESS")))
        return done[0] if done else None

    def _start(self, batch_id: int) -> tuple[int, str | None]:
        """The latest base that a batch may build on, as (first batch after it, path)."""
        for first in sorted((n for n in self._numbered(self.root, "from=") if 0 < n <= batch_id and self._counts(n - 1)), reverse=True):
            if base := self._complete(f"{self.root}/from={first}/base"):
                return first, base
        return 0, None

    def read_before(self, batch_id: int, only: DataFrame | None = None, on: Sequence[str] = ()) -> DataFrame:
        """The table as it was before a batch; with ``only``, the rows whose ``on`` columns occur there."""
        first, base = self._start(batch_id)
        batches = self._numbered(f"{self.root}/from={first}", "batch=")
        paths = [p for n, path in batches.items() if n < batch_id and self._counts(n) and (p := self._complete(path))] + ([base] if base else [])
        reader = self.spark.read.schema(self.schema)
        rows = reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        if base is None and self.initial is not None:
            rows = rows.unionByName(self.initial.withColumn("batch", F.lit(-1).cast("bigint")))
        if only is not None:
            rows = rows.join(only.select(*(F.col(c).alias(c) for c in on)), [*on], "left_semi").select(*rows.columns)
        return self.merge(rows)

    def read_latest(self) -> DataFrame:
        return self.read_before(1 << 62)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append the rows that a batch changed and return them as saved."""
        first, _ = self._start(batch_id)
        path = f"{self.root}/from={first}/batch={batch_id}/{uuid.uuid4().hex}"
        rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.parquet(path)
        if batch_id + 1 - first >= self.between:
            base = self.read_before(batch_id + 1).withColumn("batch", F.lit(batch_id).cast("bigint"))
            base.write.parquet(f"{self.root}/from={batch_id + 1}/base/{uuid.uuid4().hex}")
        return self.spark.read.schema(self.schema).parquet(path).drop("batch")
