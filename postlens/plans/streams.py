"""Streaming jobs over a data folder.

Each job reads a table of the folder as a file stream (the table's files are
the stream's input), runs until everything available is processed, with its
checkpoint and outputs in a fresh folder under the checkpoint root, and
returns the final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens import tables as tb
from postlens.plans.cleaning import word_lists
from postlens.plans.reports import HASHTAG_OF_WORD_SQL, counts_sql
from postlens.session import scratch_path
from postlens.streaming import jobs as J


#: Bytes of files that one micro-batch reads. Each batch looks up what earlier ones kept, so a backlog goes in few.
BATCH_BYTES = 4 << 30


def table_stream(spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A file stream over one table of the folder, with the table's schema.

    The table may be one file or a folder of part files; parts added to the
    folder later are picked up too.
    """
    path = tb.table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    # As a pattern that only the table's own path matches, a single file is
    # accepted like a folder.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)


def label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_id, full_text, target)``: the labelled store after streaming the landed posts."""
    lexicon, modifiers = word_lists(spark, data_dir)
    initial = tb.read_table(spark, data_dir, tb.LABELLED_POSTS).select("_id", "full_text", "target")
    return J.label_stream(spark, table_stream(spark, data_dir, tb.LANDED_POSTS), scratch_path(spark, "label-stream"),
                          initial, lexicon, modifiers)


def watermarked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, timestamp, full_text)``: landed posts passed on once, those over 50 seconds late dropped."""
    return J.watermarked_posts(spark, table_stream(spark, data_dir, tb.LANDED_POSTS), scratch_path(spark, "watermarked-posts"))


def stream_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(search, n_rows, n_posts)`` kept by a stream over the landed posts."""
    landed = table_stream(spark, data_dir, tb.LANDED_POSTS).select("search", "id")
    return J.topic_counts_stream(spark, landed, scratch_path(spark, "topic-counts"))


def stream_sentiment_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(window_start, target, n_posts)`` kept by a stream over the landed posts."""
    lexicon, modifiers = word_lists(spark, data_dir)
    return J.sentiment_by_minute_stream(spark, table_stream(spark, data_dir, tb.LANDED_POSTS),
                                        scratch_path(spark, "sentiment-by-minute"), lexicon, modifiers)


def stream_latest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(stamp, search)``: the newest valid topics, following snapshot lines as a stream."""
    return J.latest_topics_stream(spark, table_stream(spark, data_dir, tb.TOPIC_SNAPSHOTS),
                                  scratch_path(spark, "latest-topics"))


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, created_at, full_text)``: each landed post id once, from a stream."""
    posts, _ = J.dedup_posts_stream(spark, table_stream(spark, data_dir, tb.LANDED_POSTS),
                                    scratch_path(spark, "dedup-posts"))
    return posts


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(tag, n_uses, n_posts)`` over the deduplicated landed posts, from a stream."""
    _, tags = J.dedup_posts_stream(spark, table_stream(spark, data_dir, tb.LANDED_POSTS),
                                   scratch_path(spark, "hashtag-counts"), with_hashtags=True)
    return tags


# --- DuckDB statements of the final results ---------------------------------

STREAM_TOPIC_COUNTS_SQL = """
SELECT search, count(*) AS n_rows, count(DISTINCT id) AS n_posts FROM landed_posts GROUP BY search
"""

_DEDUP_SQL = """
SELECT id, created_at, full_text FROM
  (SELECT id, created_at, full_text,
          row_number() OVER (PARTITION BY id ORDER BY full_text NULLS LAST, created_at NULLS LAST) AS r
   FROM landed_posts WHERE id IS NOT NULL)
WHERE r = 1
"""

STREAM_DEDUP_POSTS_SQL = _DEDUP_SQL

STREAM_HASHTAG_COUNTS_SQL = counts_sql(HASHTAG_OF_WORD_SQL, "tag", "#", table=f"({_DEDUP_SQL})")
