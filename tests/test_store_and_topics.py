"""Store staleness, topic overlap, paging buckets, and streams over tables stored in parts."""

from helpers import rows_of
from pyspark.sql import functions as F

from postlens.operators import approx as A
from postlens.operators import reports as R
from postlens.plans import streams

DAY = 86_400_000


def test_store_staleness(spark):
    old, new = (20 * DAY) << 22, (22 * DAY + 5) << 22
    store = spark.createDataFrame([(old, "same"), (old + 1, "before"), (old + 2, None), (new, "gone"), (7, "not landed")],
                                  "_id long, full_text string")
    landed = spark.createDataFrame([(i,) for i in (old, old, old + 1, old + 2, new, None)], "id long")
    fresh = spark.createDataFrame([(old, "same"), (old + 1, "after"), (old + 2, "now")], "_id long, full_text string")
    assert rows_of(R.store_staleness(store, landed, fresh)) == [(0, 1, 0, 0, 1), (2, 3, 1, 2, 0)]


def test_topic_overlap(spark):
    topics = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (1, "c"), (2, "b"), (2, "a"), (3, "d")], "stamp long, search string")
    matches = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), ("b", 2), ("b", 3), ("c", 9), ("d", 1)], "search string, id long")
    assert rows_of(R.topic_overlap(topics, matches)) == [(1, "a", "b", 1, 2, 2), (2, "a", "b", 1, 2, 2)]


def test_streams_read_files_and_folders_alike(spark, sf001, tmp_path):
    landed = spark.read.parquet(f"{sf001}/landed_posts.parquet")
    landed.repartition(3).write.parquet(f"{tmp_path}/landed_posts.parquet")
    for job in (streams.stream_topic_counts, streams.stream_dedup_posts):
        assert rows_of(job(spark, str(tmp_path))) == rows_of(job(spark, sf001))


def test_distinct_authors_stay_within_five_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        landed = spark.read.parquet(f"{folder}/landed_posts.parquet")
        exact = dict(landed.groupBy("search").agg(F.count_distinct("user.id")).collect())
        found = {r.search: r.n_authors_est for r in A.distinct_authors_by_topic(landed).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
