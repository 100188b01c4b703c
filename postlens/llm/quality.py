"""Document quality by attention-based multiple-instance learning over passages.

A text is a bag of passages. Each passage is encoded by how often hashed pairs of neighbouring bytes occur and
by how its words repeat; a learnt layer maps that to a short vector. Gated attention weighs the passages, and
the weighted sum is scored. All weights are learnt together from labels of whole documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.words import batch_words

#: Labelled documents to learn from, at most; with 32 passages each they take 140 MB at most.
SAMPLE = 8_000
#: A passage has 100 words; texts with more than 32 such passages have 32 longer ones.
PASSAGE_WORDS, MOST_PASSAGES = 100, 32
_PAIRS = 128
WIDTH = _PAIRS + 4
_PAIR_OF = np.random.default_rng(7).integers(0, _PAIRS, 1 << 16).astype(np.int64)


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(features, first): the passages of text i are rows first[i]:first[i + 1]. Every text has at least one."""
    parts, counts = [], []
    for _, words in batch_words(texts):
        n = words.counts
        bags = np.clip(-(-n // PASSAGE_WORDS), 1, MOST_PASSAGES)
        begin = np.cumsum(bags) - bags
        rows = words.rows
        of_word = begin[rows] + (np.arange(len(rows)) - words.first[rows]) * bags[rows] // np.maximum(n[rows], 1)
        total = int(bags.sum())
        out = np.zeros((total, WIDTH), np.float32)
        if len(rows):
            # Each byte belongs to the passage of the word at or before it.
            spans = np.diff(np.append(words.start, len(words.data)))
            of_byte = np.repeat(of_word, spans)
            data = words.data[words.start[0]:].astype(np.int64)
            pair = _PAIR_OF[data[:-1] << 8 | data[1:]]
            table = np.bincount(of_byte[:-1] * _PAIRS + pair, minlength=total * _PAIRS).reshape(total, _PAIRS)
            out[:, :_PAIRS] = np.sqrt(table / np.maximum(table.sum(1, keepdims=True), 1))
            size = np.maximum(np.bincount(of_word, minlength=total), 1)
            same = np.zeros(len(rows), bool)
            same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
            order = np.lexsort((words.hashes, of_word))
            repeat = np.zeros(len(rows), bool)
            repeat[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (of_word[order][1:] == of_word[order][:-1])
            out[:, _PAIRS] = np.bincount(of_word, same, total) / size
            out[:, _PAIRS + 1] = np.bincount(of_word[order], repeat, total) / size
            out[:, _PAIRS + 2] = np.log1p(np.bincount(of_word, words.end - words.start, total) / size)
            out[:, _PAIRS + 3] = np.log1p(size) / 5
        parts.append(out)
        counts.append(bags)
    if not parts:
        return np.zeros((0, WIDTH), np.float32), np.zeros(1, np.int64)
    return np.concatenate(parts), np.append(0, np.cumsum(np.concatenate(counts)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights by name; see forward for what they do."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        code = np.tanh(((x - w["mean"]) * w["scale"]) @ w["encode"] + w["encode_bias"])
        what, gate = np.tanh(code @ w["what"]), _sigmoid(code @ w["gate"])
        pull = np.exp(np.clip((what * gate) @ w["pull"], -30, 30))
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        attention = pull / np.add.reduceat(pull, first[:-1])[owner]
        bag = np.add.reduceat(code * attention[:, None], first[:-1])
        return {"code": code, "what": what, "gate": gate, "attention": attention, "owner": owner, "bag": bag,
                "score": _sigmoid(bag @ w["out"] + w["out_bias"])}

    def gradients(self, x: np.ndarray, first: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, f = self.weights, self.forward(x, first)
        code, what, gate, attention, owner = (f[k] for k in ("code", "what", "gate", "attention", "owner"))
        off = (f["score"] - good) / len(good)
        by_bag = off[owner, None] * w["out"]
        worth = (code * by_bag).sum(1)
        pull = attention * (worth - np.add.reduceat(attention * worth, first[:-1])[owner])
        by_what = pull[:, None] * w["pull"] * gate * (1 - what ** 2)
        by_gate = pull[:, None] * w["pull"] * what * gate * (1 - gate)
        by_code = (attention[:, None] * by_bag + by_what @ w["what"].T + by_gate @ w["gate"].T) * (1 - code ** 2)
        return {"encode": ((x - w["mean"]) * w["scale"]).T @ by_code, "encode_bias": by_code.sum(0),
                "what": code.T @ by_what, "gate": code.T @ by_gate, "pull": (what * gate).T @ pull,
                "out": f["bag"].T @ off, "out_bias": off.sum(keepdims=True)}


def learn(x: np.ndarray, first: np.ndarray, good: np.ndarray, codes: int = 24, heads: int = 12,
          epochs: int = 30, batch: int = 128, seed: int = 0) -> AttentionModel:
    """Fit by Adam on small batches. Without documents every score is a half; with one label, near that label."""
    rng = np.random.default_rng(seed)
    start = {"encode": (WIDTH, codes), "what": (codes, heads), "gate": (codes, heads), "pull": (heads,), "out": (codes,)}
    weights = {k: rng.standard_normal(s) / np.sqrt(s[0]) for k, s in start.items()}
    weights |= {"encode_bias": np.zeros(codes), "out_bias": np.zeros(1), "mean": np.zeros(WIDTH), "scale": np.ones(WIDTH)}
    model = AttentionModel(weights)
    if not len(good):
        weights["out"][:] = 0
        return model
    weights["mean"], weights["scale"] = x.mean(0), 1 / (x.std(0) + 1e-2)
    moved = {k: [np.zeros_like(weights[k]), np.zeros_like(weights[k])] for k in (*start, "encode_bias", "out_bias")}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(good))
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        for a in range(0, len(order), batch):
            some = order[a:a + batch]
            size = np.diff(first)[some]
            begin = np.append(0, np.cumsum(size))
            rows = np.repeat(first[some] - begin[:-1], size) + np.arange(begin[-1])
            step += 1
            for k, g in model.gradients(x[rows], begin, good[some]).items():
                g = g + 1e-4 * weights[k]
                m, v = moved[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                weights[k] = weights[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AttentionModel:
    """Learn from at most `sample` labelled documents, drawn by a hash of their doc_id.

    labels has doc_id and quality (1 good, 0 poor; null is no label; of several, the smallest counts).
    """
    drawn = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def encode(batches):
        for batch in batches:
            x, first = passages(batch.column(0))
            yield pa.RecordBatch.from_pydict({
                "passages": pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                "quality": batch.column(1), "doc_id": batch.column(2)})

    bags = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality", "doc_id")
            .mapInArrow(encode, "passages binary, quality int, doc_id long").toArrow().sort_by("doc_id"))
    x = [np.frombuffer(v.as_buffer(), np.float32).reshape(-1, WIDTH) for v in bags.column("passages")]
    first = np.append(0, np.cumsum([len(v) for v in x])).astype(np.int64)
    return learn(np.concatenate(x) if x else np.zeros((0, WIDTH)), first, bags.column("quality").to_numpy().astype(float))


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Score of each whole text from 0 to 1; higher is better. A null text counts as empty."""
    def run(texts: pa.Array) -> pa.Array:
        scores = []
        for a in range(0, len(texts), 512):
            x, first = passages(texts.slice(a, 512))
            scores.append(model.forward(x, first)["score"])
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return F.arrow_udf(run, "double")(text)


def in_training_fold(doc_id: Column) -> Column:
    """The four fifths of documents to learn from; the others are left for measuring."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def without_poor(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least the threshold, with their columns as they are."""
    model = fit(docs, labels.where(in_training_fold(F.col("doc_id"))))
    return docs.where(quality_score(F.col("text"), model) >= threshold)
