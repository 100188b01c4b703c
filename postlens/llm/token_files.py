"""Document lengths in flat token files that have no index, by a scan for the end-of-document id.

Files are listed with their sizes and cut into blocks; tasks read only their blocks, and a vectorised search finds
the separators of each. A document may span blocks: a prefix scan over one row a block carries the last separator forward.
"""

from __future__ import annotations

import re
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens of a block, and blocks of a task.
BLOCK_TOKENS, TASK_BLOCKS = 1 << 20, 32


def _opened(name: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it of a file as Spark names it."""
    return fs.FileSystem.from_uri(quote(re.sub("^file:/+", "file:///", name), safe="/:@"))


def separators(spark: SparkSession, path: str, end_id: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """file, block, n_tokens, ends: the places of end_id in each block, counted from the file's start."""
    kind = np.dtype(f"<u{token_bytes}")

    def found(name: str, block: int, data: pa.Buffer | bytes) -> pa.RecordBatch:
        tokens = np.frombuffer(data, kind)
        return pa.RecordBatch.from_pydict({
            "file": [name], "block": [block], "n_tokens": [len(tokens)],
            "ends": pa.array([np.flatnonzero(tokens == end_id) + block * block_tokens], pa.list_(pa.int64()))})

    def run(batches):
        for batch in batches:
            for name, block, n in zip(*(c.to_pylist() for c in batch.columns)):
                store, place = _opened(name)
                with store.open_input_file(place) as file:
                    data = file.read_at(n * token_bytes, block * block_tokens * token_bytes)
                if len(data) < n * token_bytes:
                    raise EOFError(f"{name} became shorter while it was read")
                yield found(name, block, data)

    def run_whole(batches):
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = content.as_buffer()
                for block in range(-(-(len(data) // token_bytes) // block_tokens)):
                    start = block * block_tokens * token_bytes
                    size = min(block_tokens, len(data) // token_bytes - block * block_tokens) * token_bytes
                    yield found(name, block, data.slice(start, size))

    schema = "file string, block long, n_tokens long, ends array<long>"
    files = (spark.read.format("binaryFile").load(path)  # without their content
             .select("path", F.floor(F.col("length") / token_bytes).alias("size")).where("size > 0"))
    one = files.first()
    try:
        _opened(one["path"] if one else "file:/")
    except (pa.ArrowException, OSError):  # a store that only Spark opens
        return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run_whole, schema)
    numbers = F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / block_tokens))
    blocks = files.select("path", "size", F.explode(numbers).alias("block"))
    tasks = max(spark.sparkContext.defaultParallelism, -(-blocks.count() // TASK_BLOCKS))
    return (blocks.select("path", "block", F.least(F.lit(block_tokens), F.col("size") - F.col("block") * block_tokens).alias("n"))
            .repartition(tasks).mapInArrow(run, schema))


def document_lengths(spark: SparkSession, path: str, end_id: int, token_bytes: int = 2,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """file, first_token, n_tokens for each document of the token files under path, its end not counted.

    Tokens are unsigned numbers of token_bytes bytes, lowest byte first. What follows a file's last separator is a
    document too, unless it is empty; two separators in a row hold an empty document. Bytes short of a whole
    token at the end are left out. Files may have any size where pyarrow opens their store;
    from other stores Spark reads each as one value of at most 2 GB.
    """
    blocks = separators(spark, path, end_id, token_bytes, block_tokens)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    stitched = (blocks.withColumn("before", F.coalesce(F.max(last).over(earlier), F.lit(-1)))
                .withColumn("size", F.sum("n_tokens").over(whole))
                .withColumn("is_last", F.col("block") == F.max("block").over(whole)))
    closing = F.when(F.col("is_last") & (F.coalesce(last, F.col("before")) < F.col("size") - 1), F.array("size")
                     ).otherwise(F.array().cast("array<long>"))
    ends = stitched.withColumn("ends", F.concat("ends", closing))
    pairs = F.arrays_zip(F.concat(F.array("before"), F.expr("slice(ends, 1, greatest(size(ends) - 1, 0))")).alias("start"),
                         F.col("ends").alias("stop"))
    return (ends.where(F.size("ends") > 0).select("file", F.explode(pairs).alias("x"))
            .select("file", (F.col("x").getField("start") + 1).alias("first_token"),
                    (F.col("x").getField("stop") - F.col("x").getField("start") - 1).alias("n_tokens")))
