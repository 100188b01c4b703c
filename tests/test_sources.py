"""Page files, topic snapshots and the versioned store."""

import os

from postlens.operators.store import upsert
from postlens.sources import  store
from postlens.sources.versions import VersionedTable


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_versioned_store_upserts(spark, scratch):
    root = f"{scratch}/store"
    schema = "_id BIGINT, full_text STRING, target INT"
    old = spark.createDataFrame([(1, "a", 0), (2, "b", 1)], schema)
    new = spark.createDataFrame([(2, "c", -1), (3, "d", 1)], schema)
    assert store.upsert_into_store(spark, root, new, initial=old) == 0
    assert store.upsert_into_store(spark, root, new) == 1
    os.makedirs(f"{root}/v=7")  # a version folder left by a failed run
    assert store.upsert_into_store(spark, root, new) == 8
    assert sorted(map(tuple, store.read_store(spark, root).collect())) == [(1, "a", 0), (2, "c", -1), (3, "d", 1)]
    assert sorted(map(tuple, upsert(old, new).collect())) == [(1, "a", 0), (2, "c", -1), (3, "d", 1)]


def test_versioned_table_reads_only_earlier_batches(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", "x INT")
    table.write(spark.createDataFrame([(1,)], "x INT"), 0)
    table.write(spark.createDataFrame([(2,)], "x INT"), 1)
    assert [r["x"] for r in table.read_before(1).collect()] == [1]
    assert [r["x"] for r in table.read_latest().collect()] == [2]
    assert table.read_before(0).count() == 0


def files_of(folder):
    return sorted(os.path.relpath(os.path.join(d, f), folder) for d, _, names in os.walk(folder) for f in names)
