"""Drawing documents that resemble a target collection, by importance weights of hashed word runs.

Both collections are described by how often each bucket of hashed words and word pairs occurs. A bucket's gain says
how much more common it is in the target; a document's weight is the mean gain of its word runs. Gumbel noise added to
the weights turns "the highest scores" into a draw without replacement in proportion to the exponential weights.

Texts are handled a batch at a time by Arrow kernels: words become dictionary indices, neighbouring indices form pairs,
and only distinct words and pairs are hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.graph import saved
from postlens.operators.ranking import ranked

#: What separates words, once letters are lower case: all ASCII characters but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Bytes of text handled at once; a longer text is handled alone.
_CHUNK = 1 << 22


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
    row = 0
    while row < len(texts):
        before = sizes[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(sizes, before + _CHUNK, side="right")))
        yield texts.slice(row, stop - row)
        row = stop


def _hashed_runs(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and pairs, row by row, and the number of words of each row."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    words = pc.list_flatten(lists)
    real = pc.greater(pc.binary_length(words), 0)  # a text may begin or end with a separator
    rows = pc.list_parent_indices(lists).filter(real).to_numpy(zero_copy_only=False)
    coded = words.filter(real).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    entries = [x.encode() for x in coded.dictionary.to_pylist()]
    single = np.fromiter(map(crc32, entries), np.int64, len(entries)) % buckets
    first = np.flatnonzero(rows[1:] == rows[:-1])
    pairs, which = np.unique(codes[first] * len(entries) + codes[first + 1], return_inverse=True)
    left, right = np.divmod(pairs, max(len(entries), 1))
    begun = [crc32(x + b" ") for x in entries]  # a checksum can be carried on over the second word
    double = np.fromiter((crc32(entries[b], begun[a]) for a, b in zip(left.tolist(), right.tolist())),
                         np.int64, len(pairs)) % buckets
    # A row's words and pairs side by side: each pair directly after its first word.
    place = np.arange(len(codes)) + np.searchsorted(first, np.arange(len(codes)))
    runs = np.empty(len(codes) + len(first), np.int64)
    runs[place] = single[codes]
    runs[place[first] + 1] = double[which]
    return runs, np.bincount(rows, minlength=len(texts))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs over the whole column `text`. Each task sends one row a bucket at most."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _chunks(batch.column(0)):
                total += np.bincount(_hashed_runs(part, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    found = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").sum("n").collect():
        found[bucket] = n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, one added to each count."""
    more, less = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.floor(1000 * np.log((target + 1.0) * more / ((source + 1.0) * less))).astype(np.int64)


def _weight(text: Column, gains: np.ndarray) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        weights, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in _chunks(texts):
            runs, n_words = _hashed_runs(part, len(gains))
            n_runs = np.maximum(2 * n_words - 1, 0)
            total = np.zeros(len(part), np.int64)
            some = n_runs > 0
            if some.any():
                total[some] = np.add.reduceat(gains.take(runs), (np.cumsum(n_runs) - n_runs)[some])
            weights.append(total // np.maximum(n_runs, 1))
            sizes.append(n_words)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(weights))],
                                          ["n_words", "weight"])

    return F.arrow_udf(run, "n_words long, weight long").asNondeterministic()(text)  # so that it runs once a row


def scored(docs: DataFrame, target: DataFrame, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words, n_features, weight and score for each row of docs, learnt from both whole `text` columns.

    A word is a run of digits, letters and characters beyond ASCII, lower case; a feature is a word or two
    neighbouring words. Null and empty texts have no features and weight 0. The noise depends on seed and doc_id
    only, so repeated rows score alike; with a null doc_id there is no noise and no score.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("long") + 0.5) / F.lit(4294967296.0))))
    return (docs.select("doc_id", _weight(F.col("text"), gains).alias("found"))
            .select("doc_id", "found.n_words", F.greatest(2 * F.col("found.n_words") - 1, F.lit(0)).alias("n_features"),
                    "found.weight", (F.col("found.weight") + noise).alias("score")))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
              buckets: int = BUCKETS) -> DataFrame:
    """The rows of scored with `rank`: 1, 2, 3... by score for those drawn, null for the others.

    Of the documents with at least least_words words and a doc_id, percent in a hundred are drawn, rounded down; ties go
    to the smaller doc_id.
    """
    found = saved(scored(docs, target, seed, buckets))
    able = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    drawn = found.where(able).count() * percent // 100
    order = ranked(found.where(able), F.desc("score"), F.asc("doc_id"))
    return (order.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(found.where(~able).withColumn("rank", F.lit(None).cast("long"))))
