"""Keyed labelling and upserts into the labelled store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.cleaning import clean_text
from postlens.operators.sentiment import DEFAULT_THRESHOLD, label_texts

STORE_COLUMNS = ("_id", "full_text", "target")


def label_cleaned(cleaned: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(_id, timestamp, full_text, target)`` for ``clean_text`` rows, which are
    hash-partitioned by ``(_id, timestamp)`` already."""
    return label_texts(cleaned, lexicon, modifiers, ["_id", "timestamp"], "full_text", threshold,
                       partitioned=True)


def one_row_per_id(labelled: DataFrame) -> DataFrame:
    """Keep the smallest ``(full_text, target)`` of each ``_id``.

    An id whose copies carry different creation times yields one labelled row
    per time; the store holds one row per id. The aggregate is partial on the
    map side, so a heavily repeated id does not overload one task.
    """
    best = F.min(F.struct("full_text", "target")).alias("best")
    return (labelled.groupBy("_id").agg(best)
            .select("_id", F.col("best.full_text").alias("full_text"), F.col("best.target").alias("target")))


def clean_and_label(raw: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Raw posts ``(id, created_at, full_text)`` to store rows ``(_id, full_text, target)``.

    Repeated raw rows change nothing, and rows with a NULL id give nothing.
    """
    cleaned = clean_text(raw)
    return one_row_per_id(label_cleaned(cleaned, lexicon, modifiers, threshold))


def upsert(store: DataFrame, new_rows: DataFrame, key: str = "_id") -> DataFrame:
    """The store after replacing or adding ``new_rows`` by ``key``.

    Stored rows without a new row are kept unchanged; no row is deleted.
    Applying the same new rows twice gives the same store as applying them
    once. ``new_rows`` must be unique on ``key``.

    The new rows are used twice (their keys, then the rows); callers that
    compute them with a costly plan should cache them first. When their keys
    are few enough to broadcast, the store is filtered map-side and never
    shuffled; otherwise both sides are shuffled on ``key``.
    """
    columns = store.columns
    new_rows = new_rows.select(*columns)
    kept = store.join(new_rows.select(key), key, "left_anti")
    return kept.unionByName(new_rows)
