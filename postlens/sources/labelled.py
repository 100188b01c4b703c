"""The labelled store kept current batch by batch, by a stream or by scheduled runs.

Two change logs hold what is needed to label a post anew when another copy of it arrives: the smallest text of
each ``(id, timestamp)``, and the labelled rows by id. Whatever the batches, the store ends up as if all posts had been
cleaned and labelled at once.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import cleaning as C
from postlens.operators import store as S
from postlens.operators.joins import saved_meanwhile
from postlens.sources.changes import ChangeLog, newest_by

REASSEMBLED = "id BIGINT, timestamp TIMESTAMP, joined STRING"
STORE = "_id BIGINT, full_text STRING, target INT"


class ReassembledPosts:
    """``(id, timestamp) -> smallest joined text``: the posts as cleaning puts them together."""

    def __init__(self, spark: SparkSession, root: str, published: Collection[int] | None = None):
        self.log = ChangeLog(spark, f"{root}/reassembled", REASSEMBLED, lambda rows: rows.groupBy("id", "timestamp").agg(
            F.min("joined").alias("joined")), published=published)

    def update(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append what a batch of raw posts changes; returns ``(changed, before)``, the changed keys' rows now and then."""
        # Saved rather than cached: a cached table keeps one partition for each shuffle partition, however small the batch.
        with saved_meanwhile(C.joined_survivors(batch).groupBy("id", "timestamp").agg(F.min("joined").alias("joined"))) as incoming:
            known = self.log.read_before(batch_id, incoming, ["id"]).select(
                F.col("id").alias("_id"), F.col("timestamp").alias("_ts"), F.col("joined").alias("_joined"))
            same = (F.col("id") == F.col("_id")) & F.col("timestamp").eqNullSafe(F.col("_ts"))
            new = F.col("_joined").isNull() | (F.col("joined") < F.col("_joined"))
            changed = self.log.write(incoming.join(known, same, "left").where(new).select("id", "timestamp", "joined"), batch_id)
        keys = changed.select(F.col("id").alias("_id"), F.col("timestamp").alias("_ts"))
        same = (F.col("id") == F.col("_id")) & F.col("timestamp").eqNullSafe(F.col("_ts"))
        return changed, self.log.read_before(batch_id, changed, ["id"]).join(keys, same, "left_semi")


def label_reassembled(rows: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    cleaned = rows.select(F.col("id").alias("_id"), "timestamp", C.normalise_text(F.col("joined")).alias("full_text"))
    return S.label_cleaned(cleaned, lexicon, modifiers)


class LabelledStore:
    """``(_id, full_text, target)``, starting as ``initial``."""

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                 published: Collection[int] | None = None):
        self.posts = ReassembledPosts(spark, root, published)
        self.log = ChangeLog(spark, f"{root}/store", STORE, newest_by("_id"), initial, published=published)
        self.words = (lexicon, modifiers)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Clean, label and upsert a batch of raw posts. Doing a batch again changes nothing."""
        changed, _ = self.posts.update(batch, batch_id)
        rows = self.posts.log.read_before(batch_id + 1, changed, ["id"])
        self.log.write(S.one_row_per_id(label_reassembled(rows, *self.words)), batch_id)

    def read(self) -> DataFrame:
        return self.log.read_latest()
