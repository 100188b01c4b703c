"""Join helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from postlens.session import scratch_path


def with_known_size(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table in the shared scratch folder.

    Its file size is then known when a join is planned: Spark broadcasts it
    below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides above.
    """
    path = scratch_path(df.sparkSession, "join-side")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` computed once and kept as a table, as by ``with_known_size``, which is removed after the block."""
    spark = df.sparkSession
    path = scratch_path(spark, "join-side")
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
