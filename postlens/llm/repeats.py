"""Removal of passages that occur earlier in the collection, found by seeds that are extended.

Seeds: of every 20 consecutive words, one 8-word anchor is chosen by winnowing, so two equal 20-word
windows have the same anchor. Anchors are joined by hash, and only those found again are followed up.
Extension: around each such anchor, every 20-word window that holds it is looked up in both directions;
where one window after another has an earlier copy, they add up to the maximal repeat. Windows are looked
up by hash, never pair by pair, so a passage in a third of all documents costs one row per occurrence.
A task first settles what it can by itself and sends each hash once.

Rows of one doc_id are numbered. A place's start carries its row's number in the upper 32 bits. Of equal rows only
the first is looked up; all windows of the others occur earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.graph import saved
from postlens.llm.words import Words, batch_words, mix, window_hashes

#: Words of an anchor.
ANCHOR_WORDS = 8
#: Hashes that a task compares at once before it sends them on.
_HELD = 2_000_000


def winnowed(words: Words, anchor: int, window: int) -> np.ndarray:
    """Word positions of anchors such that every `window` consecutive words of a row hold one.

    The choice within a window depends on its words alone.
    """
    grams = window_hashes(words.hashes, anchor)
    span = window - anchor + 1
    starts = len(grams) - span + 1
    if starts <= 0:
        return np.zeros(0, np.int64)
    least, at = grams[:starts].copy(), np.zeros(starts, np.int64)
    for step in range(1, span):
        here = grams[step: step + starts]
        smaller = here < least
        least[smaller] = here[smaller]
        at[smaller] = step
    rows = words.rows
    inside = rows[:starts] == rows[window - 1:]
    return np.unique((np.arange(starts) + at)[inside])


def _rows(key: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
    for a in range(0, len(key), 100_000):
        cut = slice(a, a + 100_000)
        yield pa.RecordBatch.from_pydict({
            "key": key[cut].view(np.int64), "settled": np.full(len(key[cut]), settled), "doc_id": doc[cut],
            "start": start[cut], "count": count[cut].astype(np.int32)})


def _send(parts: list[tuple[np.ndarray, ...]], all_repeat: bool) -> Iterator[pa.RecordBatch]:
    """Hashed places of one task. One of each hash goes to the hash's task; the others are settled here.

    With all_repeat, a second occurrence settles the first one too; else the earliest stays open. Settled places
    in a row are sent as one. Empties parts.
    """
    key, doc, start = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    order = np.lexsort((start, doc, key))
    key, doc, start = key[order], doc[order], start[order]
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    yield from _rows(key[first], doc[first], start[first], np.ones(int(first.sum())), False)
    settled = ~first
    if all_repeat:
        settled[:-1] |= ~first[1:]
    doc, start = doc[settled], start[settled]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    begin = np.ones(len(doc), bool)
    begin[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    count = np.diff(np.append(np.flatnonzero(begin), len(doc)))
    doc, start = doc[begin], start[begin]
    # They need no particular task: spread them.
    spread = mix(doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64))
    yield from _rows(spread, doc, start, count, True)


def _found_again(hashed: DataFrame, all_repeat: bool) -> DataFrame:
    """doc_id, places (start, count): those settled, or whose hash occurs before them (all_repeat: or after)."""
    def run(batches):
        last = None  # the place held back: its successor may have the same hash
        tied = False

        for batch in batches:
            x = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(x[0]):
                continue
            if last is not None:
                x = [np.concatenate([a, b]) for a, b in zip(last, x)]
            key, settled, doc, start, count = x
            same = (key[1:] == key[:-1]) & ~settled[1:] & ~settled[:-1]
            out = settled | np.r_[tied, same]
            if all_repeat:
                out |= np.r_[same, False]
            end = len(key) - 1
            tied = bool(same[-1]) if len(same) else tied
            last = [a[end:] for a in x]
            out[end] = False
            yield pa.RecordBatch.from_pydict({"doc_id": doc[out], "start": start[out], "count": count[out]})
        if last is not None and (last[1][0] or tied):
            yield pa.RecordBatch.from_pydict({"doc_id": last[2], "start": last[3], "count": last[4]})

    return (hashed.repartition("key").sortWithinPartitions("key", "settled", "doc_id", "start")
            .mapInArrow(run, "doc_id long, start long, count int")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("places")))


def _anchors(placed: DataFrame, window: int) -> DataFrame:
    def run(batches):
        held, total = [], 0
        for batch in batches:
            ids = batch.column(0).field("doc_id").to_numpy(zero_copy_only=False)
            upper = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64) << 32
            for row, words in batch_words(batch.column(0).field("text")):
                at = winnowed(words, ANCHOR_WORDS, window)
                rows = words.rows[at]
                held.append((window_hashes(words.hashes, ANCHOR_WORDS)[at] if len(at) else np.zeros(0, np.uint64),
                             ids[row + rows], at - words.first[rows] + upper[row + rows]))
                total += len(at)
                if total > _HELD:
                    yield from _send(held, True)
                    held, total = [], 0
        if held:
            yield from _send(held, True)

    return placed.select("doc", "number").mapInArrow(run, "key long, settled boolean, doc_id long, start long, count int")


def _marked(words: Words, lists: pa.Array, before: int, after: int, last: int) -> np.ndarray:
    """Marks words start-before .. start+count-1+after around each row's listed places, within 0 .. n_words-last."""
    marks = np.zeros(len(words.hashes) + 1, np.int32)
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    starts, count = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in lists.flatten().flatten())
    starts &= 0xFFFFFFFF
    first, size = words.first[rows], words.counts[rows]
    low, high = np.maximum(starts - before, 0), np.minimum(starts + count - 1 + after, size - last)
    ok = high >= low
    np.add.at(marks, (first + low)[ok], 1)
    np.add.at(marks, (first + high)[ok] + 1, -1)
    return np.cumsum(marks[:-1]) > 0


def _windows(placed: DataFrame, window: int) -> DataFrame:
    """Every window that holds a repeated anchor."""
    def run(batches):
        held, total = [], 0
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids = batch.column(0).field("doc_id").to_numpy(zero_copy_only=False)
            upper = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64) << 32
            for row, words in batch_words(batch.column(0).field("text")):
                lists = batch.column(2).slice(row, len(words.first) - 1)
                at = np.flatnonzero(_marked(words, lists, window - ANCHOR_WORDS, 0, window))
                rows = words.rows[at]
                held.append((window_hashes(words.hashes, window)[at] if len(at) else np.zeros(0, np.uint64),
                             ids[row + rows], at - words.first[rows] + upper[row + rows]))
                total += len(at)
                if total > _HELD:
                    yield from _send(held, False)
                    held, total = [], 0
        if held:
            yield from _send(held, False)

    return placed.select("doc", "number", "places").mapInArrow(run, "key long, settled boolean, doc_id long, start long, count int")


def _cut(text: pa.Array, lists: pa.Array, window: int) -> Iterator[pa.RecordBatch]:
    for row, words in batch_words(text):
        rows = len(words.first) - 1
        gone = _marked(words, lists.slice(row, rows), 0, window - 1, 1) & (words.counts >= window)[words.rows]
        counts = np.zeros(len(gone) + 1, np.int64)
        np.cumsum(gone, out=counts[1:])
        # A word goes with the white space after it, up to the next word or the row's end.
        row_ends = np.append(words.data_offsets[1:], len(words.data))
        following = np.append(words.start[1:], len(words.data))
        stop = np.minimum(following, row_ends[words.rows])
        edge = np.zeros(len(words.data) + 1, np.int32)
        np.add.at(edge, words.start[gone], 1)
        np.add.at(edge, stop[gone], -1)
        keep = np.cumsum(edge[:-1]) == 0
        kept = np.zeros(len(keep) + 1, np.int64)
        np.cumsum(keep, out=kept[1:])
        cut = pa.Array.from_buffers(pa.large_string(), rows, [
            None, pa.py_buffer(kept[words.data_offsets]), pa.py_buffer(words.data[keep])])
        yield pa.RecordBatch.from_pydict({
            "text": cut.cast(pa.string()), "n_words": words.counts,
            "n_removed": counts[words.first[1:]] - counts[words.first[:-1]]})


def _numbered(rows: DataFrame) -> DataFrame:
    """Add to rows (doc, doc_id) a number among those of the same doc_id, and whether an equal row stands before.

    Only rows that share their doc_id are dealt out and sorted for it.
    """
    several = saved(rows.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    alone = rows.withColumns({"number": F.lit(1), "again": F.lit(False)})
    if several.isEmpty():
        return alone
    in_order = Window.partitionBy("doc_id").orderBy("text_hash")
    text_hash = F.xxhash64("doc.text")
    shared = (rows.join(several, "doc_id", "left_semi").withColumn("text_hash", text_hash)
              .withColumns({"number": F.row_number().over(in_order),
                            "again": F.coalesce(F.lag("text_hash").over(in_order) == F.col("text_hash"), F.lit(False))})
              .drop("text_hash"))
    return alone.join(several, "doc_id", "left_anti").unionByName(shared)


def without_repeats(docs: DataFrame, window: int = 20, counts: str | None = "repeats") -> DataFrame:
    """Cut every word that lies in a run of `window` words which also starts earlier in the collection.

    Earlier means a smaller doc_id, or the same document and a smaller position; all runs are judged on the
    input. Rows of one doc_id follow each other in a fixed order of their texts, so the first of equal rows keeps its
    text. Returns the input's columns with the text cut, and the struct `counts` (n_words, n_removed), if it is to have
    a name; a column of that name is replaced. Words keep the white space that follows them, and a text without repeats
    stays as it is. Null texts stay null, with no words. Rows with a null doc_id stay unchanged and are compared with
    nothing.
    """
    names = [c for c in docs.columns if c != counts]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("doc"), "doc_id")
    placed = _numbered(rows.where("doc_id is not null"))

    def with_places(hashed: DataFrame, all_repeat: bool) -> DataFrame:
        # The join reads the same columns of all rows each time, so Spark deals the texts out once.
        found = _found_again(hashed, all_repeat).withColumnRenamed("doc_id", "found_id")
        own = F.filter("places", lambda x: F.shiftright(x["start"], 32) == F.col("number"))
        return placed.join(found, placed["doc_id"] == found["found_id"], "left").withColumn("places", own)

    near = with_places(_anchors(placed.where("not again"), window), True)
    known = with_places(_windows(near.where("not again"), window), False)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(2**31 - 1).alias("count")))
    known = known.select("doc", F.when(F.col("again"), everything).otherwise(F.col("places")).alias("places"))
    known = known.unionByName(rows.where("doc_id is null").select("doc", F.lit(None).alias("places")))

    def run(text: pa.Array, lists: pa.Array) -> pa.Array:
        parts = [x.to_struct_array() for x in _cut(text, lists, window)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    cut: Column = F.arrow_udf(run, "text string, n_words long, n_removed long")(F.col("doc.text"), F.col("places"))
    done = known.withColumn("cut", cut)
    return done.select(
        *(F.when(F.col("doc.text").isNotNull(), F.col("cut.text")).alias("text") if c == "text"
          else F.col(f"doc.`{c}`") for c in names),
        *([F.struct("cut.n_words", "cut.n_removed").alias(counts)] if counts else []))
