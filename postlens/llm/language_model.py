"""A class-based bigram language model (word classes by exchange clustering) that scores whole texts.

P(word | word before) = P(class | class before) * P(word | class). Classes are learnt from all training
texts: exchange clustering moves the most frequent words between classes while the likelihood of the class
bigrams rises, then each further frequent word joins the class that fits what stands before it. All other
words form one class of their own, whose members' counts stay distributed and are joined to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.graph import saved
from postlens.llm.words import Words, batch_words, mix

#: Words with a class of their own choice; they are sent to every task (about 1 MB).
FREQUENT = 50_000
#: Words that the exchange algorithm moves, and the classes.
CORE, CLASSES, SWEEPS = 1_000, 48, 6
#: The hash that stands for the end of a text.
END = np.uint64(0xE17D0FDEAD5EED01)


@dataclass
class Tokens:
    """Tokens of a chunk's rows: each row's words, then its end."""

    hashes: np.ndarray
    rows: np.ndarray
    last: np.ndarray  # of each row

    @staticmethod
    def of(words: Words) -> Tokens:
        n = len(words.first) - 1
        last = words.first[1:] + np.arange(n)
        hashes = np.full(len(words.hashes) + n, END, np.uint64)
        inner = np.ones(len(hashes), bool)
        inner[last] = False
        hashes[inner] = words.hashes
        return Tokens(hashes, np.repeat(np.arange(n), words.counts + 1), last)

    def before(self, ids: np.ndarray, end: int) -> np.ndarray:
        """What stands before each token; a text begins after an end."""
        out = np.empty_like(ids)
        out[1:] = ids[:-1]
        out[:1] = end
        out[self.last[:-1] + 1] = end
        return out


def _lookup(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of hashes in a sorted array; its length where they aren't in it."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, len(known))


def _counted(docs: DataFrame, keys: Callable[[Tokens], np.ndarray]) -> DataFrame:
    """key, n over all texts. Each task counts before it sends."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def send():
            value, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"key": value.view(np.int64), "n": n})

        for batch in batches:
            for _, words in batch_words(batch.column(0), lower=True):
                held.append(keys(Tokens.of(words)))
                total += len(held[-1])
                if total > 3_000_000:
                    yield send()
                    held, total = [], 0
        if held:
            yield send()

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """The class of each word, from pairs[v, w], how often w follows v. The likelihood never falls."""
    words = len(pairs)
    of = np.arange(words) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    left, right = pairs @ member, pairs.T @ member  # of each word: classes after it, and before it
    for _ in range(sweeps):
        moved = 0
        for w in range(words):
            old, after, before, own = of[w], left[w].copy(), right[w].copy(), pairs[w, w]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            grown = _f(table + after) - _f(table)
            gained = _f(table + before[:, None]) - _f(table)
            diagonal = np.diagonal(table)
            gain = (grown.sum(1) - np.diagonal(grown) + gained.sum(0) - np.diagonal(gained)
                    + _f(diagonal + after + before + own) - _f(diagonal))
            for total, more in ((table.sum(1), after.sum() + own), (table.sum(0), before.sum() + own)):
                gain -= _f(total + more) - _f(total)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            if new != old:
                moved += 1
                of[w] = new
                left[:, old] -= pairs[:, w]
                left[:, new] += pairs[:, w]
                right[:, old] -= pairs[w]
                right[:, new] += pairs[w]
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """What every task needs to score a text; counts of the other words stay in `counts`."""

    known: np.ndarray  # hashes of the frequent words, ascending
    class_of: np.ndarray  # of each frequent word; then of all other words
    step: np.ndarray  # log10 P(class | class before)
    emit: np.ndarray  # log10 P(word | class); 0 for other words
    base: np.ndarray  # log10 of the unigram estimate; 0 for other words
    train_tokens: int
    vocabulary: int
    rare_tokens: int
    rare_words: int
    discount: float
    counts: DataFrame | None  # key, n of all words


def fit(docs: DataFrame, frequent: int = FREQUENT) -> ClassModel:
    """Learn from every text of docs. Null texts count as empty. Letters A-Z count as a-z."""
    spark = docs.sparkSession
    counts = saved(_counted(docs, lambda t: t.hashes))
    top = counts.orderBy(F.desc("n"), "key").limit(frequent).toArrow()
    hashes = top.column(0).to_numpy().view(np.uint64)
    sizes = top.column(1).to_numpy().astype(float)
    if not len(hashes):  # no text at all
        hashes, sizes = np.array([END]), np.array([0.0])
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("ones"),
                       F.count_if(F.col("n") == 2).alias("twos")).first()
    order = np.argsort(hashes)
    known, sizes, rank = hashes[order], sizes[order], np.argsort(order)
    core = min(CORE, len(known))
    shared = spark.sparkContext.broadcast((known, order))

    def core_pairs(tokens: Tokens) -> np.ndarray:
        known, order = shared.value
        ids = np.append(order, len(known))[_lookup(known, tokens.hashes)]  # by frequency
        end = int(order[_lookup(known, np.array([END]))[0]]) if END in known else core
        first = tokens.before(ids, end)
        inside = (ids < core) & (first < core)
        return (first[inside] * core + ids[inside]).astype(np.uint64)

    found = _counted(docs, core_pairs).toArrow()  # at most CORE squared rows
    pairs = np.zeros(core * core)
    pairs[found.column(0).to_numpy()] = found.column(1).to_numpy()
    core_class = exchange_classes(pairs.reshape(core, core), CLASSES, SWEEPS)

    rare = CLASSES
    class_of = np.full(len(known) + 1, rare)
    class_of[rank[:core]] = core_class
    end_class = int(np.append(class_of, rare)[_lookup(known, np.array([END]))[0]])
    placed = spark.sparkContext.broadcast((known, class_of))

    def contexts(tokens: Tokens) -> np.ndarray:
        known, class_of = placed.value
        ids = _lookup(known, tokens.hashes)
        first = tokens.before(class_of[ids], end_class)
        return (ids * (CLASSES + 1) + first).astype(np.uint64)

    found = _counted(docs, contexts).toArrow()  # at most FREQUENT * CLASSES rows
    table = np.zeros((len(known) + 1) * (CLASSES + 1))
    table[found.column(0).to_numpy()] = found.column(1).to_numpy()
    table = table.reshape(-1, CLASSES + 1)  # [word, class before]
    profile = np.zeros((CLASSES, CLASSES + 1))
    np.add.at(profile, core_class, table[rank[:core]])
    profile = (profile + 0.5) / (profile.sum(1, keepdims=True) + 0.5 * (CLASSES + 1))
    further = rank[core:]
    class_of[further] = np.argmax(table[further] @ np.log(profile.T), axis=1)
    end_class = int(np.append(class_of, rare)[_lookup(known, np.array([END]))[0]])
    final = spark.sparkContext.broadcast((known, class_of))

    def steps(tokens: Tokens) -> np.ndarray:
        known, class_of = final.value
        now = class_of[_lookup(known, tokens.hashes)]
        return (tokens.before(now, end_class) * (CLASSES + 1) + now).astype(np.uint64)

    found = _counted(docs, steps).toArrow()
    bigrams = np.zeros((CLASSES + 1) ** 2)
    bigrams[found.column(0).to_numpy()] = found.column(1).to_numpy()
    bigrams = bigrams.reshape(CLASSES + 1, -1)
    share = (bigrams.sum(0) + 1) / (bigrams.sum() + CLASSES + 1)
    step = np.log10((bigrams + 10 * share) / (bigrams.sum(1, keepdims=True) + 10))
    in_class = np.bincount(class_of[:-1], sizes, CLASSES + 1)
    tokens, vocabulary = int(total["n"] or 0), int(total["v"])
    emit = np.log10(np.maximum(sizes, 1) / np.maximum(in_class[class_of[:-1]], 1))
    base = np.log10((sizes + 1) / (tokens + vocabulary + 1))
    return ClassModel(known, class_of, step, np.append(emit, 0.0), np.append(base, 0.0), tokens, vocabulary,
                      tokens - int(sizes.sum()), max(0, vocabulary - len(known)),
                      max(0.1, total["ones"] / max(1, total["ones"] + 2 * total["twos"])), counts)


def scored(docs: DataFrame, model: ClassModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probabilities) of each whole text.

    base_score is the add-one unigram estimate. In both, all words unseen in training share one further
    vocabulary entry. An empty or null text is its end alone. Rows are told apart by doc_id: repeated rows
    add up. Columns other than doc_id and text are ignored; rows with a null doc_id form one text.
    """
    local = ClassModel(**{**vars(model), "counts": None})
    shared = docs.sparkSession.sparkContext.broadcast(local)

    def run(batches) -> Iterator[pa.RecordBatch]:
        m = shared.value
        end = int(m.class_of[_lookup(m.known, np.array([END]))[0]])
        for batch in batches:
            docs_ids = batch.column(0)
            for row, words in batch_words(batch.column(1), lower=True):
                tokens = Tokens.of(words)
                n = len(words.first) - 1
                ids = _lookup(m.known, tokens.hashes)
                now = m.class_of[ids]
                score = m.step[tokens.before(now, end), now] + m.emit[ids]
                other = ids == len(m.known)
                rows, hashes = tokens.rows[other], tokens.hashes[other]
                by = np.lexsort((hashes, rows))
                rows, hashes = rows[by], hashes[by]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                times = np.diff(np.append(np.flatnonzero(new), len(rows)))
                rows, hashes = rows[new], hashes[new]
                # One row with the sums of each text, under a key that no word needs, then its other words.
                spread = mix(np.arange(n, dtype=np.uint64) + words.data_offsets[:-1].astype(np.uint64) * np.uint64(977))
                nothing = np.zeros(len(rows))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": docs_ids.take(pa.array(np.concatenate([np.arange(n), rows]) + row)),
                    "key": np.concatenate([spread, hashes]).view(np.int64),
                    "times": np.concatenate([np.zeros(n, np.int64), times]),
                    "n_tokens": np.concatenate([words.counts + 1, nothing.astype(np.int64)]),
                    "n_known": np.concatenate([np.bincount(tokens.rows, ~other, n).astype(np.int64),
                                               nothing.astype(np.int64)]),
                    "base": np.concatenate([np.bincount(tokens.rows, m.base[ids], n), nothing]),
                    "score": np.concatenate([np.bincount(tokens.rows, score, n), nothing])})

    parts = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, key long, times long, n_tokens long, n_known long, base double, score double")
    seen = F.coalesce("n", F.lit(0))
    rest = float(model.rare_tokens + 1)
    unseen = (model.discount * model.rare_words + 1) / rest
    return (parts.join(model.counts, "key", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("times") * F.log10((seen + 1) / F.lit(float(model.train_tokens + model.vocabulary + 1)))
              ).alias("base_score"),
        F.sum(F.col("score") + F.col("times") * F.log10(
            F.when(seen > 0, F.greatest(seen - model.discount, F.lit(0.01)) / rest).otherwise(unseen))).alias("score")))
