"""Structured Streaming jobs over landed page files and topic snapshot files.

Sources are file streams with a declared schema; Spark's checkpoint records
which files each micro-batch read, so a restart neither loses nor repeats a
file. Outputs are kept exact whatever the batch boundaries:

* Results that depend on all posts seen so far keep a log of changes
  (``ChangeLog``) written in ``foreachBatch``: a batch appends the posts that
  are new or whose text it changed, relabels only these, and adds +1/-1 to
  counts derived from them. Posts that are merely fetched again cost nothing more.
* ``watermarked_posts`` is for streams where posts that arrive more than 50
  seconds late may be dropped. It needs only recent keys, which Spark keeps in
  its state store.

Otherwise there is no lateness bound: an old post is processed whenever it
arrives, so every key is kept. The logs keep them in files, since a state store
holds its keys in the executors' memory, and each of its tasks reports figures
for every state partition, which grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import text as T
from postlens.operators.joins import saved_meanwhile
from postlens.operators.reports import hashtag_counts
from postlens.operators.topics import parse_snapshot_lines
from postlens.sources.labelled import LabelledStore, ReassembledPosts, label_reassembled
from postlens.sources.changes import ChangeLog, newest_by, summed_by
from postlens.sources.versions import VersionedTable

AVAILABLE_NOW = {"availableNow": True}
EVERY_MINUTE = {"processingTime": "1 minute"}
LATENESS = "50 seconds"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Partitions of a state store at most. Each costs every micro-batch a task and files, even when it has no rows.
STATE_PARTITIONS = 200

WATERMARKED = "id BIGINT, timestamp TIMESTAMP, full_text STRING"
MINUTE_COUNTS = "window_start TIMESTAMP, target INT, n_posts BIGINT"
DEDUP = "id BIGINT, created_at STRING, full_text STRING"
TAG_COUNTS = "tag STRING, n_uses BIGINT, n_posts BIGINT"
TOPIC_POSTS = "search STRING, id BIGINT"
TOPIC_COUNTS = "search STRING, n_rows BIGINT, n_posts BIGINT"
LATEST = "stamp BIGINT, search STRING"


def run(stream: DataFrame, checkpoint: str, trigger: dict | None = None, output_mode: str = "append",
        sink: Callable[[DataFrame, int], None] | None = None, wait: bool = True) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and a checkpoint; with the
    default ``availableNow`` trigger, process everything available and stop."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or AVAILABLE_NOW)).foreachBatch(sink)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


@contextmanager
def few_state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """A stream started in this block keeps its state in ``most`` partitions or fewer.

    Spark takes their number from the session's shuffle partitions when a stream first starts, and never changes it.
    Batch jobs want more of those for larger tables; state that only holds recent keys doesn't.
    """
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(usual), most)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


def watermarked_posts(spark: SparkSession, raw: DataFrame, root: str, lateness: str = LATENESS,
                      trigger: dict | None = None, wait: bool = True, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """``(id, timestamp, full_text)``: each post and creation time once, dropping those that arrive late.

    A post is late when it was created ``lateness`` or more before the newest
    post of earlier batches. State holds only keys that can still arrive in
    time. A post without a readable time is never late, so its key is kept for
    good. Rows without an id give nothing. Spark's file sink and checkpoint
    make the output exact across restarts.
    """
    posts = raw.where(F.col("id").isNotNull()).select("id", T.parse_created_at("created_at").alias("timestamp"), "full_text")
    once = posts.withWatermark("timestamp", lateness).dropDuplicates(["id", "timestamp"])
    writer = (once.writeStream.format("parquet").option("path", f"{root}/posts")
              .option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or AVAILABLE_NOW)))
    with few_state_partitions(spark, state_partitions):
        query = writer.start()
    if wait:
        query.awaitTermination()
    return spark.read.schema(WATERMARKED).parquet(f"{root}/posts")


def label_stream(spark: SparkSession, raw: DataFrame, root: str, initial_store: DataFrame,
                 lexicon: DataFrame, modifiers: DataFrame, trigger: dict | None = None) -> DataFrame:
    """Keep the labelled store current from a stream of raw posts.

    Each micro-batch appends the posts whose text it changed, relabels these
    ids from all their copies, and appends their rows to the store, which
    starts as ``initial_store``. Returns the final store.
    """
    store = LabelledStore(spark, root, initial_store, lexicon, modifiers)
    run(raw.select("id", "created_at", "full_text"), f"{root}/checkpoint", trigger, sink=store.update)
    return store.read()


def sentiment_by_minute_stream(spark: SparkSession, raw: DataFrame, root: str, lexicon: DataFrame,
                               modifiers: DataFrame, trigger: dict | None = None) -> DataFrame:
    """Labelled posts per one-minute window of creation time, from a stream.

    Each ``(id, timestamp)`` counts once with the label of its smallest copy so
    far; when a later copy changes that label, the old count is taken back.
    Rows without a time are not counted. Returns ``(window_start, target, n_posts)``.
    """
    state = ReassembledPosts(spark, root)
    counts = ChangeLog(spark, f"{root}/counts", MINUTE_COUNTS, summed_by("window_start", "target"))

    def per_minute(rows: DataFrame, sign: int) -> DataFrame:
        labelled = label_reassembled(rows.where(F.col("timestamp").isNotNull()), lexicon, modifiers)
        return labelled.select(F.window("timestamp", "1 minute")["start"].alias("window_start"), "target",
                               F.lit(sign).cast("bigint").alias("n_posts"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed, before = state.update(batch, batch_id)
        delta = per_minute(changed, 1).unionByName(per_minute(before, -1))
        counts.write(delta.groupBy("window_start", "target").agg(F.sum("n_posts").alias("n_posts")), batch_id)

    run(raw.select("id", "created_at", "full_text"), f"{root}/checkpoint", trigger, sink=sink)
    return counts.read_latest()


def topic_counts_stream(spark: SparkSession, landed: DataFrame, root: str, trigger: dict | None = None) -> DataFrame:
    """Running ``(search, n_rows, n_posts)`` of landed rows.

    Each micro-batch appends the topics' posts that no earlier one had, and
    adds its rows and these posts to the counts.
    """
    seen = ChangeLog(spark, f"{root}/seen", TOPIC_POSTS, lambda rows: rows.drop("batch"))  # each pair is appended once
    counts = ChangeLog(spark, f"{root}/counts", TOPIC_COUNTS, summed_by("search"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        with saved_meanwhile(batch.groupBy("search", "id").agg(F.count(F.lit(1)).alias("n_rows"))) as incoming:
            known = seen.read_before(batch_id).select(F.col("search").alias("_search"), F.col("id").alias("_id"))
            same = (F.col("id") == F.col("_id")) & F.col("search").eqNullSafe(F.col("_search"))
            new = seen.write(incoming.where(F.col("id").isNotNull()).join(known, same, "left_anti").select("search", "id"), batch_id)
            delta = (incoming.select("search", "n_rows", F.lit(0).alias("n_posts"))
                     .unionByName(new.select("search", F.lit(0).alias("n_rows"), F.lit(1).alias("n_posts"))))
            counts.write(delta.groupBy("search").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_posts").alias("n_posts")), batch_id)

    run(landed.select("search", "id"), f"{root}/checkpoint", trigger, sink=sink)
    return counts.read_latest()


def _copy_order() -> Column:
    """Orders the copies of a post by ``(full_text, created_at)``, NULLs last."""
    return F.struct(F.col("full_text").isNull(), "full_text", F.col("created_at").isNull(), "created_at")


def _smallest_copy(rows: DataFrame) -> DataFrame:
    """Per id, the copy with the smallest ``(full_text, created_at)``, NULLs last."""
    best = F.min(F.struct(_copy_order().alias("k"), "created_at", "full_text")).alias("best")
    return rows.groupBy("id").agg(best).select("id", "best.created_at", "best.full_text")


def dedup_posts_stream(spark: SparkSession, landed: DataFrame, root: str, trigger: dict | None = None,
                       with_hashtags: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Each landed post id once, with its smallest copy, from a stream.

    Each micro-batch appends the ids that are new or now have a smaller copy to
    the output table, which also tells later batches what is known. With
    ``with_hashtags``, hashtag counts over the deduplicated posts are kept too,
    by taking back the changed posts' old tags and adding their new ones.
    """
    posts = ChangeLog(spark, f"{root}/posts", DEDUP, newest_by("id"))
    tags = ChangeLog(spark, f"{root}/hashtags", TAG_COUNTS, summed_by("tag"))

    def tag_delta(rows: DataFrame, sign: int) -> DataFrame:
        return hashtag_counts(rows).select("tag", (F.col("n_uses") * sign).alias("n_uses"),
                                           (F.col("n_posts") * sign).alias("n_posts"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        with saved_meanwhile(_smallest_copy(batch)) as incoming:
            known = posts.read_before(batch_id, incoming, ["id"]).select(F.col("id").alias("_id"), _copy_order().alias("_known"))
            ordered = incoming.withColumn("_order", _copy_order()).join(known, F.col("id") == F.col("_id"), "left")
            new = F.col("_known").isNull() | (F.col("_order") < F.col("_known"))
            changed = posts.write(ordered.where(new).select(*incoming.columns), batch_id)
        if with_hashtags:
            delta = tag_delta(changed, 1).unionByName(tag_delta(posts.read_before(batch_id, changed, ["id"]), -1))
            tags.write(delta.groupBy("tag").agg(F.sum("n_uses").alias("n_uses"), F.sum("n_posts").alias("n_posts")), batch_id)

    run(landed.where(F.col("id").isNotNull()).select("id", "created_at", "full_text"), f"{root}/checkpoint", trigger, sink=sink)
    return posts.read_latest(), (tags.read_latest() if with_hashtags else None)


def latest_topics_stream(spark: SparkSession, lines: DataFrame, root: str, trigger: dict | None = None) -> DataFrame:
    """The newest snapshot's valid topics, from a stream of snapshot lines.

    The state table holds only the rows of the largest stamp seen, blank topics
    as a NULL marker row, so a blank newest snapshot hides older ones and a
    late file with a smaller stamp changes nothing.
    """
    state = VersionedTable(spark, f"{root}/latest", LATEST)

    def sink(batch: DataFrame, batch_id: int) -> None:
        topics = parse_snapshot_lines(batch)
        marked = topics.select("stamp", F.when(T.col_of("search").rlike(r"(?U)\S"), F.col("search")).alias("search"))
        both = state.read_before(batch_id).unionByName(marked)
        newest = both.select(F.max("stamp")).scalar()
        state.write(both.where(F.col("stamp") == newest).distinct(), batch_id)

    run(lines.select("file_name", "line_no", "line"), f"{root}/checkpoint", trigger, sink=sink)
    return state.read_latest().where(F.col("search").isNotNull())

