"""Groups of documents whose word shingles overlap: an exact Jaccard self-join over whole texts.

Two sets of Jaccard similarity t share a shingle among the first n - ceil(t * n) + 1 of either, in any
common order. Shingles found in many documents come last in that order, so a passage that a third of all
documents quote costs no comparisons.

Set relations then save work twice. Lists of documents per shingle are cut by position: an entry too far
into its set to reach the overlap is skipped. And a document's answers follow from those of a document
very similar to it: each list is first compared with one member only, the links found join documents into
components, and later only lists that still span several components are compared, across those components.
The member is the one with the fewest rarer shingles: among altered copies, the closest to their common text.
Every link between different components is thus tested, while a group of n near copies costs about n tests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.graph import connected_components, saved
from postlens.llm.words import _WORD_BASE, Words, _hash_spans, batch_words, mix, window_hashes
from postlens.session import scratch_path

#: Most shingles kept as "frequent" (8 bytes each). They only order the sets; results don't depend on them.
FREQUENT = 1 << 20
#: Fewest bins of a set's outline, as a power of two, and the most shingles for each bin on average: with more, the
#: outlines of any two long texts look alike.
BIN_BITS = 8
SHINGLES_A_BIN = 8


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, hashes): row i's distinct shingles, ascending, are hashes[first[i]:first[i + 1]]."""
    n = words.counts
    every = window_hashes(words.hashes, size)
    rows = words.rows
    whole = rows[: len(every)] == rows[size - 1:] if len(every) else np.zeros(0, bool)
    short = np.flatnonzero((n > 0) & (n < size))  # the whole sequence is the one shingle
    alone = mix(_hash_spans(words.hashes, _WORD_BASE, words.first[short], words.first[short + 1])
                + n[short].astype(np.uint64))
    hashes = np.concatenate([every[whole], alone])
    owner = np.concatenate([rows[: len(every)][whole], short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return np.searchsorted(owner, np.arange(len(n) + 1)), hashes


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for row, words in batch_words(batch.column(1), lower=True):
        first, hashes = shingle_sets(words, size)
        yield ids[row: row + len(first) - 1], first, hashes


def _fingerprints(first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for each set, equal for equal sets."""
    out = []
    for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes ^ np.uint64(salt)), out=total[1:])
        out.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
    return out[0], out[1]


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def _outlines(first: np.ndarray, hashes: np.ndarray) -> pa.Array:
    """How many of each set's shingles fall into each of its bins, 255 standing for any higher number.

    Bins are ranges of hashes. Larger sets have more of them, always a power of two.
    """
    n = np.diff(first)
    bits = np.maximum(BIN_BITS, np.ceil(np.log2(np.maximum(n, 1) / SHINGLES_A_BIN)).astype(np.int64))
    begin = np.append(0, np.cumsum(1 << bits))
    bins = np.repeat(begin[:-1], n) + (hashes >> np.repeat(64 - bits, n).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(bins, minlength=begin[-1]), 255).astype(np.uint8)
    return pa.array([counts[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])], pa.binary())


def _members(docs: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, n_shingles, twin: the smallest id with an equal set), (doc_id, n_shingles, outline)."""
    def run(batches):
        for batch in batches:
            for ids, first, hashes in _sets(batch, size):
                one, two = _fingerprints(first, hashes)
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "n_shingles": np.diff(first), "one": one, "two": two,
                                                  "outline": _outlines(first, hashes)})

    sets = saved(docs.mapInArrow(run, "doc_id long, n_shingles long, one long, two long, outline binary"))
    key = ["one", "two", "n_shingles"]
    twins = sets.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("twin"))
    members = sets.drop("outline").join(twins, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("twin", "doc_id").alias("twin"))
    return saved(members), sets.select("doc_id", "n_shingles", "outline")


def _frequent(docs: DataFrame, size: int, most: int) -> np.ndarray:
    """The most frequent shingles, rarest first. Each task sends those that it meets in several documents."""
    def run(batches):
        held, total = [], 0

        def counted():
            values = np.concatenate(held)
            held.clear()
            values.sort()
            begin = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
            n = np.diff(np.append(begin, len(values)))
            often = n >= 2
            return _batch(shingle=values[begin[often]].view(np.int64), n=n[often])

        for batch in batches:
            for _, _, hashes in _sets(batch, size):
                held.append(hashes)
                total += len(hashes)
                if total > 4_000_000:
                    yield counted()
                    total = 0
        if total:
            yield counted()

    top = (docs.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(most).select("shingle"))
    return top.toArrow().column(0).to_numpy()[::-1].view(np.uint64).copy()


def _first_shingles(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """shingle, doc_id, n, place: each set's rarest shingles, as many as a similar set must meet.

    A task sends equal sets once.
    """
    rank = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[rank], rank.astype(np.int32)))

    def run(batches):
        known, rank = shared.value
        sent: set[tuple[int, int]] = set()
        for batch in batches:
            for ids, first, hashes in _sets(batch, size):
                new = np.zeros(len(ids), bool)
                for i, key in enumerate(zip(*(x.tolist() for x in _fingerprints(first, hashes)))):
                    if key not in sent:
                        sent.add(key)
                        new[i] = True
                n = np.diff(first)
                owner = np.repeat(np.arange(len(ids)), n)
                order = np.full(len(hashes), -1, np.int32)
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    order = np.where(known[at] == hashes, rank[at], -1)
                by = np.lexsort((hashes, order, owner))
                place = np.arange(len(hashes)) - first[owner]
                keep = new[owner] & (place < (n - (-(-percent * n // 100)) + 1)[owner])
                yield _batch(shingle=hashes[by][keep].view(np.int64), doc_id=ids[owner[keep]],
                             n=n[owner[keep]].astype(np.int32), place=place[keep].astype(np.int32))

    return docs.mapInArrow(run, "shingle long, doc_id long, n int, place int")


def _shared_lists(entries: DataFrame) -> DataFrame:
    """Entries whose shingle occurs again, each with its list's first entry: hub, hub_n, hub_place.

    `more` is false where a list has only these two.
    """
    def run(batches):
        last, hub = None, None  # the entry held back, and its list's first entry

        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if not x.shape[1]:
                continue
            if last is not None:
                x = np.concatenate([last, x], axis=1)
            same = x[0, 1:] == x[0, :-1]
            begins = np.r_[True, ~same]
            at = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            size = np.diff(np.append(np.flatnonzero(begins), len(begins)))
            more = np.repeat(size != 2, size)
            more[at == at[-1]] = True  # may go on
            heads = x[1:, at]
            going_on = hub is not None
            if going_on:  # the first list began in an earlier batch
                heads[:, at == 0] = hub[:, None]
                more[at == 0] = True
            keep = np.r_[False, same] | np.r_[same, False]
            keep[0] |= going_on
            held = x.shape[1] - 1
            hub = heads[:, held].copy() if keep[held] else None
            out = keep.copy()
            out[held] = False
            last = x[:, held:]
            yield _batch(**{k: v[out] for k, v in zip(NAMES, [*x, *heads])}, more=more[out])
        if last is not None and hub is not None:
            yield _batch(**{k: v for k, v in zip(NAMES, [*last, *hub[:, None]])}, more=np.array([True]))

    NAMES = ("shingle", "doc_id", "n", "place", "hub", "hub_n", "hub_place")
    return (entries.repartition("shingle").sortWithinPartitions("shingle", "place", "doc_id")
            .mapInArrow(run, ", ".join(f"{k} long" for k in NAMES) + ", more boolean"))


def _can_reach(percent: int, n: str, place: str, other_n: str, other_place: str) -> str:
    """Whether sets whose first common shingle stands at these places can be similar enough.

    All that they share then stands there or later. Similar sets pass in the list of that shingle.
    """
    return f"(100 + {percent}) * least({n} - {place}, {other_n} - {other_place}) >= {percent} * ({n} + {other_n})"


def _alike(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can still be similar enough: in no bin can they share more than the smaller count."""
    def run(batches):
        for batch in batches:
            n, m = (batch.column(i).to_numpy() for i in (2, 3))
            most = np.minimum(n, m)
            bins = np.stack([pc.binary_length(batch.column(i)).to_numpy() for i in (4, 5)])
            for sizes in np.unique(bins, axis=1).T:
                rows = np.flatnonzero((bins == sizes[:, None]).all(0))
                # Neighbouring bins of the finer outline are added up to those of the other.
                x, y = (np.frombuffer(b"".join(batch.column(i).take(pa.array(rows)).to_pylist()), np.uint8)
                        .reshape(len(rows), sizes.min(), -1).sum(2, dtype=np.uint16) for i in (4, 5))
                low = np.minimum(x, y)
                most[rows] = np.where((low >= 255).any(1), most[rows], low.sum(1, dtype=np.int64))
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * most >= percent * (n + m)))

    return (pairs.join(outlines.toDF("a", "n", "outline_a"), "a").join(outlines.toDF("b", "m", "outline_b"), "b")
            .select("a", "b", "n", "m", "outline_a", "outline_b").mapInArrow(run, "a long, b long"))


def _links(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by their whole sets."""
    spark = docs.sparkSession
    place = scratch_path(spark, "compared")
    pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().write.parquet(place)

    def whole(batches):
        for batch in batches:
            for ids, first, hashes in _sets(batch, size):
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "items": pa.array(
                    [hashes[a:b].astype("<u8").tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())})

    # Read from a file, the list has a known size: Spark sends it to all tasks if it is small, else it shuffles.
    sets = saved(docs.join(spark.read.parquet(place), "doc_id", "left_semi").mapInArrow(whole, "doc_id long, items binary"))

    def run(batches):
        for batch in batches:
            good = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                both = np.concatenate([np.frombuffer(v.as_buffer(), "<u8") for v in (x, y)])
                both.sort(kind="stable")
                inside = int(np.count_nonzero(both[1:] == both[:-1]))
                good[i] = 100 * inside >= percent * (len(both) - inside)
            yield batch.select(["a", "b"]).filter(pa.array(good))
            pa.default_memory_pool().release_unused()

    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long"))


def _across(lists: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that meet in a list and can still be similar enough."""
    placed = lists.join(found, lists["doc_id"] == found["node"], "left").select(
        "shingle", "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("component"))
    # Shingles of one shared passage list the same documents: the first of these lists says it all.
    mixed = (placed.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("entries"), F.sum("place").alias("places"),
        F.bit_xor(F.xxhash64("doc_id")).alias("one"), F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("two"))
        .where("low < high").groupBy("entries", "one", "two").agg(F.min(F.struct("places", "shingle")).alias("list")))
    spanning = saved(placed.join(mixed.select("list.shingle"), "shingle"))
    other = spanning.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "n", "place", "component")))
    return (spanning.join(other, "shingle").where("component < other_component")
            .where(_can_reach(percent, "n", "place", "other_n", "other_place"))
            .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct())


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 75,
                   frequent: int = FREQUENT) -> DataFrame:
    """Group documents by links: doc_id, n_shingles, component_id (the smallest doc_id reachable).

    Two documents link when 100 * shared >= percent * united distinct shingles. Letters A-Z count as a-z.
    A text with fewer words than a shingle is one shingle; null, empty and blank texts have none and link
    with nothing. Repeated rows come back repeated; a doc_id given to several texts links where one of them
    does. Columns other than doc_id and text are ignored. Rows with a null doc_id link with nothing and have a null
    component_id.
    """
    def sizes(batches):
        for batch in batches:
            for _, first, _ in _sets(batch, shingle_words):
                n = np.diff(first)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.nulls(len(n), pa.int64()), "n_shingles": n,
                                                  "component_id": pa.nulls(len(n), pa.int64())})

    unnamed = docs.where("doc_id is null").select("doc_id", "text").mapInArrow(
        sizes, "doc_id long, n_shingles long, component_id long")
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    members, outlines = _members(docs, shingle_words)
    lists = saved(_shared_lists(_first_shingles(docs, shingle_words, percent,
                                                _frequent(docs, shingle_words, frequent))))

    met = (lists.where("doc_id != hub").where(_can_reach(percent, "n", "place", "hub_n", "hub_place"))
           .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct())
    near = saved(_alike(met, outlines, percent))
    links = saved(_links(near, docs, shingle_words, percent))
    across = (_across(lists.where("more").select("shingle", "doc_id", "n", "place"), connected_components(links), percent)
              .join(near, ["a", "b"], "left_anti"))
    links = links.union(_links(saved(_alike(across, outlines, percent)), docs, shingle_words, percent))

    twin = members.select("doc_id", "twin")
    links = (links.join(twin.toDF("a", "twin_a"), "a").join(twin.toDF("b", "twin_b"), "b")
             .select(F.col("twin_a").alias("a"), F.col("twin_b").alias("b")))
    groups = connected_components(links)
    return members.join(groups, members["twin"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "twin").alias("component_id")).union(unnamed)


def keep_one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without those that have a similar document, directly or by links, of smaller doc_id.

    Takes the options of similar_groups. Columns stay as they are; repeated rows of one doc_id all stay, and so do
    rows with a null doc_id.
    """
    groups = similar_groups(docs, **options)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
