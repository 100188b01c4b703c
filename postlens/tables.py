"""Access to the input tables of a data folder.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``).
Column selection is left to Catalyst: every job selects only what it uses, and
the Parquet scan reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTS = "posts"
LANDED_POSTS = "landed_posts"
NEWS_PAGES = "news_pages"
TOPIC_SNAPSHOTS = "topic_snapshots"
LABELLED_POSTS = "labelled_posts"
TOPIC_CURSORS = "topic_cursors"
LEXICON = "lexicon"
MODIFIERS = "modifiers"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
