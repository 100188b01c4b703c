"""Streaming jobs: the final result equals the batch result, whatever the
batch boundaries, and a restart neither loses nor repeats a file."""

import os

from pyspark.sql import functions as F

from postlens.operators import store as S
from postlens.operators.topics import latest_topics, parse_snapshot_lines
from postlens.plans import streams as plans
from postlens.sources.changes import ChangeLog, newest_by
from postlens.sources.labelled import LabelledStore, ReassembledPosts
from postlens.streaming import jobs as J

LANDED = "file_name STRING, search STRING, id BIGINT, created_at STRING, full_text STRING"


def split_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` parquet files, one per call, so each is a micro-batch."""
    for i in range(parts):
        df.where(F.abs(F.hash("id", "full_text")) % parts == i).coalesce(1).write.parquet(f"{folder}/part{i}")


def stream_of(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def landed_sample(spark, odd):
    return spark.read.parquet(f"{odd}/landed_posts.parquet").select(
        "file_name", "search", "id", "created_at", "full_text")


def test_label_stream_equals_batch_upsert(spark, odd, scratch):
    landed = landed_sample(spark, odd)
    lexicon = spark.read.parquet(f"{odd}/lexicon.parquet")
    modifiers = spark.read.parquet(f"{odd}/modifiers.parquet")
    initial = spark.read.parquet(f"{odd}/labelled_posts.parquet").select(*S.STORE_COLUMNS)
    split_files(spark, landed, f"{scratch}/in", 3)
    raw = stream_of(spark, f"{scratch}/in", landed.schema)
    streamed = J.label_stream(spark, raw, f"{scratch}/out", initial, lexicon, modifiers)
    batch = S.upsert(initial, S.clean_and_label(landed.select("id", "created_at", "full_text"), lexicon, modifiers))
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_restart_neither_loses_nor_repeats(spark, odd, scratch):
    landed = landed_sample(spark, odd)
    lexicon = spark.read.parquet(f"{odd}/lexicon.parquet")
    modifiers = spark.read.parquet(f"{odd}/modifiers.parquet")
    initial = spark.read.parquet(f"{odd}/labelled_posts.parquet").select(*S.STORE_COLUMNS)
    split_files(spark, landed, f"{scratch}/all", 2)
    schema = landed.schema
    # The first run sees one file; the restart, with the same checkpoints, sees both.
    spark.read.parquet(f"{scratch}/all/part0").write.parquet(f"{scratch}/in/part0")
    J.topic_counts_stream(spark, stream_of(spark, f"{scratch}/in", schema), f"{scratch}/tc")
    J.label_stream(spark, stream_of(spark, f"{scratch}/in", schema), f"{scratch}/ls", initial, lexicon, modifiers)
    spark.read.parquet(f"{scratch}/all/part1").write.parquet(f"{scratch}/in/part1")
    counts = J.topic_counts_stream(spark, stream_of(spark, f"{scratch}/in", schema), f"{scratch}/tc")
    store = J.label_stream(spark, stream_of(spark, f"{scratch}/in", schema), f"{scratch}/ls", initial, lexicon,
                           modifiers)
    expected = landed.groupBy("search").agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.count_distinct("id").alias("n_posts"))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))
    batch = S.upsert(initial, S.clean_and_label(landed.select("id", "created_at", "full_text"), lexicon, modifiers))
    assert sorted(map(tuple, store.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_dedup_and_hashtags_stream(spark, odd, scratch):
    landed = landed_sample(spark, odd)
    split_files(spark, landed, f"{scratch}/in", 3)
    posts, tags = J.dedup_posts_stream(spark, stream_of(spark, f"{scratch}/in", landed.schema), f"{scratch}/out",
                                       with_hashtags=True)
    batch = J._smallest_copy(landed.where(F.col("id").isNotNull()))
    assert sorted(map(tuple, posts.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    from postlens.operators.reports import hashtag_counts
    assert sorted(map(tuple, tags.collect())) == sorted(map(tuple, hashtag_counts(batch).collect()))


def test_sentiment_by_minute_stream_equals_batch(spark, odd, scratch):
    landed = landed_sample(spark, odd)
    lexicon = spark.read.parquet(f"{odd}/lexicon.parquet")
    modifiers = spark.read.parquet(f"{odd}/modifiers.parquet")
    split_files(spark, landed, f"{scratch}/in", 3)
    streamed = J.sentiment_by_minute_stream(spark, stream_of(spark, f"{scratch}/in", landed.schema),
                                            f"{scratch}/out", lexicon, modifiers)
    from postlens.operators.cleaning import clean_text
    labelled = S.label_cleaned(clean_text(landed), lexicon, modifiers).where(F.col("timestamp").isNotNull())
    batch = labelled.groupBy(F.window("timestamp", "1 minute")["start"].alias("window_start"), "target").agg(
        F.count(F.lit(1)).alias("n_posts"))
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_latest_topics_stream_ignores_late_older_snapshot(spark, scratch):
    schema = "file_name STRING, line_no INT, line STRING"
    files = [[("genericspider_20220701100100", 1, '{"search": "new"}')],
             [("genericspider_20220701100000", 1, '{"search": "old"}')]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/f{i}")
    got = J.latest_topics_stream(spark, stream_of(spark, f"{scratch}/in", schema), f"{scratch}/out")
    all_rows = spark.createDataFrame([r for f in files for r in f], schema)
    expected = latest_topics(parse_snapshot_lines(all_rows))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) == [(20220701100100, "new")]


def at(second):
    """A creation date so many seconds after ten o'clock."""
    return f"Mon Jun 01 {10 + second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d} +0000 2026"


def test_watermarked_posts_over_batches_and_a_restart(spark, scratch):
    # Made-up posts, one list a micro-batch. The third batch comes after a restart.
    batches = [[(1, at(1000), "a"), (1, at(1000), "a"), (2, at(1200), "b"), (7, None, "x"), (None, at(1200), "no id")],
               [(2, at(1200), "b"), (7, None, "x"), (7, "no date", "x"), (4, at(1160), "in time"), (3, at(1100), "late")],
               [(2, at(1200), "b"), (5, at(1400), "e"), (7, None, "x"), (2, at(1160), "other time"), (8, None, "y")]]
    schema = "id BIGINT, created_at STRING, full_text STRING"

    def run_after(i):
        spark.createDataFrame(batches[i], schema).coalesce(1).write.parquet(f"{scratch}/in/b{i}")
        return J.watermarked_posts(spark, stream_of(spark, f"{scratch}/in", schema), f"{scratch}/out")

    run_after(0)
    run_after(1)
    found = sorted((r.id, r.timestamp and r.timestamp.strftime("%M:%S"), r.full_text) for r in run_after(2).collect())
    assert found == [(1, "16:40", "a"), (2, "19:20", "other time"), (2, "20:00", "b"), (4, "19:20", "in time"),
                     (5, "23:20", "e"), (7, None, "x"), (8, None, "y")]


def test_change_log(spark, scratch):
    log = ChangeLog(spark, scratch, "k INT, v STRING", newest_by("k"), spark.createDataFrame([(1, "old"), (9, None)], "k INT, v STRING"), 3)
    for batch, rows in enumerate([[(1, "a"), (2, "b")], [(2, "c"), (None, "n")], [(3, "d")], [(1, None)], [(4, "e")]]):
        frame = spark.createDataFrame(rows, "k INT, v STRING")
        log.write(frame, batch)
        log.write(frame, batch)  # the batch is replayed
    assert {r.k: r.v for r in log.read_latest().collect()} == {1: None, 2: "c", 3: "d", 4: "e", 9: None, None: "n"}
    assert {r.k: r.v for r in log.read_before(2).collect()} == {1: "a", 2: "c", 9: None, None: "n"}
    assert [r.v for r in log.read_before(4, spark.createDataFrame([(1,)], "k INT"), ["k"]).collect()] == [None]
    assert os.listdir(f"{scratch}/from=3")  # the base after three batches


def test_a_backlog_of_many_files_goes_in_few_batches(spark, scratch):
    rows = spark.range(6).selectExpr("'f' as file_name", "'t' as search", "id", "'x' as created_at", "'a' as full_text")
    rows.repartition(3).write.parquet(f"{scratch}/landed_posts.parquet")

    def batches(name, **options):
        seen = []
        J.run(plans.table_stream(spark, scratch, "landed_posts", **options), f"{scratch}/{name}", sink=lambda _, batch: seen.append(batch))
        return seen

    assert batches("whole") == [0] and batches("bounded", bytes_per_batch=1) == [0, 1, 2]


def test_no_post_of_a_backlog_is_late(spark, scratch):
    # Made-up posts, the newest in the file that is read first.
    for second in (9000, 5000, 1000):
        rows = spark.createDataFrame([(second, at(second), "a")], "id BIGINT, created_at STRING, full_text STRING")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/landed_posts.parquet")
    assert sorted(r.id for r in plans.watermarked_posts(spark, scratch).collect()) == [1000, 5000, 9000]


def most_tasks(spark, sink, folder, schema, checkpoint):
    """The tasks of the largest stage of a stream, where shuffles may use up to 60 partitions."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        query = J.run(stream_of(spark, folder, schema), checkpoint, sink=sink)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    return max(info.numTasks for s in stages if (info := tracker.getStageInfo(s)))


def test_a_small_batch_of_posts_takes_few_tasks(spark, odd, scratch):
    landed = landed_sample(spark, odd)
    split_files(spark, landed, f"{scratch}/in", 1)
    posts = ReassembledPosts(spark, f"{scratch}/out")
    assert 0 < most_tasks(spark, lambda batch, i: posts.update(batch, i), f"{scratch}/in", landed.schema, f"{scratch}/c") < 60
    assert posts.log.read_latest().count() > 0


def state_partitions(folder):
    return {name for path, names, _ in os.walk(folder) if os.path.basename(os.path.dirname(path)) == "state" for name in names if name.isdigit()}


def test_topic_counts_over_batches_need_no_state_store(spark, scratch):
    # Made-up rows, one list a micro-batch.
    batches = [[("a", 1), ("a", 1), ("b", 1), ("c", None)], [("a", 1), ("a", 2), ("c", None)], [("b", 1), ("c", 3)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "search STRING, id BIGINT").coalesce(1).write.parquet(f"{scratch}/in/b{i}")
    counts = J.topic_counts_stream(spark, stream_of(spark, f"{scratch}/in", "search STRING, id BIGINT"), f"{scratch}/out")
    assert sorted(map(tuple, counts.collect())) == [("a", 4, 2), ("b", 2, 1), ("c", 3, 1)]
    assert not state_partitions(f"{scratch}/out")


def test_smaller_copies_replace_hashtags_without_a_state_store(spark, scratch):
    # Made-up posts, one list a micro-batch.
    batches = [[(1, "d", "#old b"), (2, None, None)], [(1, "d", "#a"), (1, "d", "#old b"), (2, "d", None)], [(1, "e", "#a"), (3, "d", "#a")]]
    schema = "id BIGINT, created_at STRING, full_text STRING"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/b{i}")
    posts, tags = J.dedup_posts_stream(spark, stream_of(spark, f"{scratch}/in", schema), f"{scratch}/out", with_hashtags=True)
    assert sorted(map(tuple, posts.collect())) == [(1, "d", "#a"), (2, "d", None), (3, "d", "#a")]
    assert sorted(map(tuple, tags.collect())) == [("a", 2, 2)]
    assert not state_partitions(f"{scratch}/out")


def test_watermark_state_has_its_own_number_of_partitions(spark, scratch):
    schema = "id BIGINT, created_at STRING, full_text STRING"
    spark.createDataFrame([(1, at(1000), "a")], schema).write.parquet(f"{scratch}/in/b0")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    found = J.watermarked_posts(spark, stream_of(spark, f"{scratch}/in", schema), f"{scratch}/out", state_partitions=2)
    assert found.count() == 1 and state_partitions(f"{scratch}/out") == {"0", "1"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_labelling_a_small_batch_takes_few_tasks(spark, odd, scratch):
    landed = landed_sample(spark, odd)
    split_files(spark, landed, f"{scratch}/in", 1)
    initial, lexicon, modifiers = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("labelled_posts", "lexicon", "modifiers"))
    store = LabelledStore(spark, f"{scratch}/out", initial.select(*S.STORE_COLUMNS), lexicon, modifiers)
    assert 0 < most_tasks(spark, store.update, f"{scratch}/in", landed.schema, f"{scratch}/c") < 60
