"""Resampling, the hash manifest and the token store against plain versions, on small invented inputs with odd rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm import jobs, manifest, resampling, token_store

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n_chars long, rank string, leaf int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    words = ["Apple", "pear,", "don't", "Äpfel", "x1", "--", "naïve", "3.5", "été.", "<|endoftext|>", "ét", "　", "PEAR"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(70)]
    texts += [None, "", "  \n ", "one", "?!", "long " * 30_000 + "end", texts[0], "\x00a\x0bb\x85c", "'s 't"]
    found = [(i, t, ["en", "de", None][i % 7 % 3], None if i % 11 == 0 else i, "clash", 0) for i, t in enumerate(texts)]
    return found + [found[4], found[4], (None, "no id", "en", 1, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(x.encode()) % 50 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_draw_by_importance(spark, docs, rows):
    goal = ["pear apple", None, "", "x1 pear x1 pear"]
    target = spark.createDataFrame([(t,) for t in goal], "text string")
    found = resampling.resampled(docs, target, percent=25, least_words=20, buckets=50).collect()
    have, want = Counter(), Counter()
    for r in rows:
        have.update(runs(r[1])[1])
    for t in goal:
        want.update(runs(t)[1])
    gains = [math.floor(1000 * math.log((want[b] + 1) * (have.total() + 50) / ((have[b] + 1) * (want.total() + 50))))
             for b in range(50)]
    expected, able = [], []
    for doc_id, text, *_ in rows:
        n, features = runs(text)
        weight = sum(gains[b] for b in features) // len(features) if features else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
            able += [(-score, doc_id)] * (n >= 20)
        expected.append((doc_id, n, len(features), weight, score))
    assert sorted((tuple(r)[:5] for r in found), key=repr) == sorted(expected, key=repr)
    drawn = sorted((r.rank, r.doc_id) for r in found if r["rank"] is not None)
    assert drawn == [(i + 1, d) for i, (_, d) in enumerate(sorted(able)[:len(able) * 25 // 100])] and drawn


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """Root, and the siblings of each leaf."""
    nodes, width, siblings = leaves, 1, [[] for _ in leaves]
    while len(nodes) > 1:
        for i, found in enumerate(siblings):
            first = i // width // fanout * fanout
            found += [x for j, x in enumerate(nodes[first:first + fanout], first) if j != i // width]
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        width *= fanout
    return nodes[0], siblings


@pytest.mark.parametrize("fanout, block", [(2, 4096), (2, 2), (3, 3), (2, 4)])
def test_manifest_equals_a_whole_tree(docs, rows, fanout, block):
    fields = ("doc_id", "lang", "n_chars", "text")
    wrong = F.when(F.col("doc_id") % 5 == 0, F.lit("0" * 64))
    found = manifest.proved(docs, fields, fanout=fanout, block_leaves=block, carry={"wrong": wrong})
    found = found.withColumns({"again": manifest.folded(F.coalesce("wrong", "leaf"), F.col("proof")),
                               "told": manifest.proof_hash(F.col("proof"))}).collect()
    groups = {}
    for doc_id, text, lang, n_chars, *_ in rows:
        leaf = digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, lang, n_chars, text)))
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    order = sorted(groups, key=lambda x: (x is not None, x or ""))
    trees = [tree([x[2] for x in sorted(groups[g])], fanout) for g in order]
    root, upper = tree([t[0] for t in trees], fanout)
    expected = sorted((leaf, sub, root, digest(*own, *rest)) for g, (sub, siblings), rest in zip(order, trees, upper)
                      for (_, _, leaf), own in zip(sorted(groups[g]), siblings))
    assert sorted((r.leaf, r.subroot, r.root, r.told) for r in found) == expected
    assert all((r.again == root) == (r.wrong is None) for r in found)


def test_token_store_round_trip(spark, docs, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "PACK_DOCUMENTS", 7)
    definition = token_store.read_definition()
    known = Tokenizer.from_str(definition)
    place = str(tmp_path / "store")
    token_store.write_tokens(docs, place, end_id=1)
    found = token_store.read_tokens(spark, place).orderBy("start").collect()
    ids = {doc_id: known.encode(text or "", add_special_tokens=False).ids + [1] for doc_id, text, *_ in rows}
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x or 0))
    start = 0
    for r in found:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids[r.doc_id]
        assert (r.start, r.n_tokens) == (start, len(ids[r.doc_id]))
        start += r.n_tokens
    some = token_store.read_tokens(spark, place, [3, 40, 1000])
    assert sorted(tuple(r) for r in some.collect()) == [tuple(r) for r in found if r.doc_id in (3, 40)]


def test_token_store_with_a_dictionary_and_a_tokenizer_without_word_ends(spark, tmp_path):
    # A made-up vocabulary of single letters and two merges.
    (tmp_path / token_store.TOKENIZER_FILE).write_text(
        '{"version": "1.0", "added_tokens": [], "normalizer": null, "pre_tokenizer": null, "post_processor": null, "decoder": null,'
        ' "truncation": null, "padding": null, "model": {"type": "BPE", "vocab": {"a": 0, "b": 2, " ": 3, "ab": 4, "b ": 5},'
        ' "merges": [["a", "b"], ["b", " "]]}}')
    texts = {i: "ab" * (i % 5) + " b " + "ba" * (i % 7) for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    token_store.write_tokens(docs, str(tmp_path / "store"), 1, str(tmp_path))
    assert len(spark.read.parquet(str(tmp_path / "store/dictionary")).first()["hash"]) == 64
    known = Tokenizer.from_file(str(tmp_path / token_store.TOKENIZER_FILE))
    for r in token_store.read_tokens(spark, str(tmp_path / "store")).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == known.encode(texts[r.doc_id]).ids + [1]


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert resampling.resampled(none, docs).count() == 0
    assert resampling.resampled(docs, none).count() == docs.count()
    assert manifest.proved(none, ["doc_id"]).count() == 0
    token_store.write_tokens(none, str(tmp_path / "store"), 1)
    assert token_store.read_tokens(spark, str(tmp_path / "store")).count() == 0


def test_jobs_over_a_folder_of_tables(spark, docs, tmp_path):
    whole = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("source", F.lit("web"))
    whole.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("apple pear",)], "text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    drawn = jobs.benchmark_like_documents(spark, str(tmp_path))
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"] and drawn.count() == whole.count()
    for r in jobs.document_manifest(spark, str(tmp_path)).join(whole.select("doc_id", "n_chars"), "doc_id").collect():
        altered = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None
        assert r.verified != altered and (r.folded_root == r.root) == r.verified
    stored = jobs.stored_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.start for r in stored] == [sum(x.n_tokens for x in stored[:i]) for i in range(len(stored))]
