"""The labelled store as versioned Parquet.

Each upsert writes the merged store as a new version folder
``<root>/v=<n>`` and never overwrites the version it reads. A version is
complete once Spark's commit marker ``_SUCCESS`` exists; readers take the
newest complete version, so a failed run leaves the store as it was and a
rerun produces the same result. New version numbers are larger than any
folder present, complete or not, so leftovers of a failed run are never
reused or deleted. On a cluster with a table format that supports keyed
merges, the same upsert can be written there instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.store import upsert

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_versions(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    """(all version numbers, complete version numbers) under ``root``."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return [], []
    every, complete = [], []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            n = int(name[len(VERSION_PREFIX):])
            every.append(n)
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                complete.append(n)
    return sorted(every), sorted(complete)


def latest_version(spark: SparkSession, root: str) -> int | None:
    complete = list_versions(spark, root)[1]
    return complete[-1] if complete else None


def read_store(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version, or None when the store has none."""
    n = latest_version(spark, root)
    return None if n is None else spark.read.parquet(f"{root}/{VERSION_PREFIX}{n}")


def write_version(spark: SparkSession, root: str, rows: DataFrame) -> int:
    """Write ``rows`` as a new version; returns its number."""
    every = list_versions(spark, root)[0]
    n = (every[-1] + 1) if every else 0
    rows.write.mode("errorifexists").parquet(f"{root}/{VERSION_PREFIX}{n}")
    return n


def upsert_into_store(spark: SparkSession, root: str, new_rows: DataFrame, key: str = "_id",
                      initial: DataFrame | None = None) -> int:
    """Merge ``new_rows`` into the newest version (or ``initial`` for an empty
    store) and write the result as a new version. ``new_rows`` are read twice, so
    pass a saved table."""
    current = read_store(spark, root)
    if current is None:
        current = initial if initial is not None else new_rows.limit(0)
    return write_version(spark, root, upsert(current, new_rows, key))
