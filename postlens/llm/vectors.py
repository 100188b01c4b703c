"""Near-duplicate vectors: sign hashing by random hyperplanes, exact cosines, connected components.

Vectors whose signs agree on all hyperplanes of one of several tables meet in a bucket, where their cosines
are computed as one matrix product. A large bucket is cut into blocks that meet two by two, in separate
tasks. A bucket returns link counts and local components, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.graph import connected_components, saved

#: Vectors of a bucket that one task compares at once.
BLOCK = 1_024
#: Share of pairs at the threshold itself that meet in a bucket; closer pairs meet more often.
RECALL = 0.98


def hash_shape(count: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """(bits, tables): enough bits for buckets of about 32 unlike vectors, and the tables the recall takes."""
    bits = min(30, max(4, round(math.log2(max(count, 1) / 32 + 1))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def _unit(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, vector of length 1) for each vector with a direction."""
    for i, v in enumerate(vectors):
        if v.is_valid and len(v) and not v.values.null_count:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(x).all() and (largest := np.abs(x).max()) > 0:
                x = x / largest  # keeps the squares of very large and very small numbers in range
                yield i, x / math.sqrt(float(x @ x))


def _blocks(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Sorted batches, cut and joined so that each group of equal first columns is one batch."""
    held: list[pa.RecordBatch] = []
    now = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(i).to_numpy() for i in range(keys)], axis=1)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if held and tuple(key[a]) != now:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            now = tuple(key[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    label = np.arange(n)
    while True:
        old = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == old).all():
            return label


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = RECALL) -> DataFrame:
    """vec_id, n_links (other vectors of cosine >= threshold), component_id (smallest vec_id reachable).

    Reads vec_id and embedding. A vector that is null, empty or zero, or holds a null or non-finite number,
    links with nothing, nor do vectors of different lengths. Equal vectors are compared once and all
    counted. Repeated vec_ids come back repeated. Some links near the threshold are missed (see RECALL).
    """
    vectors = vectors.select("vec_id", "embedding")

    def normal(batches):
        for batch in batches:
            found = dict(_unit(batch.column(1)))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "unit": pa.array(
                [found[i].tobytes() if i in found else None for i in range(batch.num_rows)], pa.binary())})

    units = saved(vectors.mapInArrow(normal, "vec_id long, unit binary"))
    twins = saved(units.where("unit is not null").groupBy("unit")
                  .agg(F.min("vec_id").alias("twin"), F.count("*").alias("copies")))
    bits, tables = hash_shape(twins.count(), threshold, recall)

    def hashed(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            parts = {}
            for i, x in enumerate(batch.column(0)):
                parts.setdefault(len(x.as_buffer()), []).append(i)
            for size, rows in parts.items():
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size // 8, tables * bits))
                some = batch.take(pa.array(rows))
                x = np.stack([np.frombuffer(v.as_buffer()) for v in some.column(0)])
                signs = (x @ planes[size] > 0).reshape(len(x), tables, bits)
                codes = (signs * (1 << np.arange(bits))).sum(2).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(list(codes), pa.list_(pa.int32()))], ["unit", "twin", "copies", "codes", "code"])

    coded = (twins.mapInArrow(hashed, "unit binary, twin long, copies long, codes binary, code array<int>")
             .select("unit", "twin", "copies", "codes", F.posexplode("code").alias("table", "code"))
             .withColumn("length", F.octet_length("unit")))
    bucket = ["length", "table", "code"]
    sizes = coded.groupBy(bucket).count().where("count > 1")
    blocks = (coded.join(sizes, bucket)
              .withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("int"))
              .withColumn("part", F.pmod(F.xxhash64("twin"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select(*bucket, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      "part", "twin", "copies", "codes", "unit"))
    key = [*bucket, "low", "high"]

    def compare(batches):
        for group in _blocks(batches, len(key)):
            if group.num_rows < 2:
                continue
            table, low, high = (group.column(i)[0].as_py() for i in (1, 3, 4))
            part, twin, copies = (group.column(i).to_numpy() for i in (5, 6, 7))
            codes = np.stack([np.frombuffer(v.as_buffer(), np.int32) for v in group.column(8)])
            x = np.stack([np.frombuffer(v.as_buffer()) for v in group.column(9)])
            a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
            if low != high:  # pairs within a part are another block's
                across = part[a] != part[b]
                a, b = a[across], b[across]
            if not len(a):
                continue
            new = np.ones(len(a), bool)  # not met in an earlier table
            for t in range(table):
                new &= codes[a, t] != codes[b, t]
            links = np.bincount(a[new], copies[b[new]], len(x)) + np.bincount(b[new], copies[a[new]], len(x))
            # Label by the smallest id of each local component.
            order = np.argsort(twin, kind="stable")
            place = np.argsort(order, kind="stable")
            root = order[_local_components(len(x), place[a], place[b])[place]]
            met = np.unique(np.concatenate([a, b]))
            yield pa.RecordBatch.from_pydict({"twin": twin[met], "links": links[met].astype(np.int64),
                                              "root": twin[root[met]]})

    found = saved(blocks.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "twin long, links long, root long"))
    links = found.groupBy("twin").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "twin", "root").withColumnRenamed("node", "twin")
    per_twin = twins.join(links, "twin", "left").join(groups, "twin", "left").select(
        "unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "twin").alias("component_id"))
    return units.join(per_twin, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
