"""The corpus pipeline, stage by stage and as a whole, over small invented documents with odd rows."""

import numpy as np
import pytest

import corpus_pipeline

GOOD = "a calm and plain account of the river near the old mill where people walked each evening {}".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    place = tmp_path_factory.mktemp("corpus")

    def good(i):
        return " ".join(rng.permutation(GOOD + [f"w{i}x{k}" for k in range(20)]))

    def poor():
        return " ".join(rng.choice(["$$$", "BUY", "!!!", "click", "###"], 40))

    shared = " ".join(f"shared{k}" for k in range(30))
    texts = {i: good(i) if i % 4 else poor() for i in range(240)}
    texts |= {300: texts[1], 301: texts[2] + " extra", 302: f"{good(302)} {shared}", 303: f"{good(303)} {shared}", 304: None, 305: ""}
    rows = [(i, t, "en", ["web", "books", None][i % 3], None if t is None else len(t), i % 5) for i, t in texts.items()]
    rows += [rows[6], (None, good(999), None, "web", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, repeats int")
    docs.repartition(4).write.parquet(str(place / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(240)], "doc_id long, quality int").write.parquet(
        str(place / "labels.parquet"))
    return str(place)


def test_each_stage_acts_on_what_the_one_before_kept(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        kept[name] = docs.collect()
        assert i == 4 or docs.columns[:len(columns)] == columns
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    good = {i for i in range(240) if i % 4}
    assert good | {None, 302, 303} <= ids["quality classifier"] and not ids["quality classifier"] & set(range(0, 240, 4))
    assert ids["near duplicates"] == ids["quality classifier"] - {300, 301}
    text = {r.doc_id: r.text for r in kept["repeated passages"] if r.text != ""}
    assert "shared7" in text[302] and "shared7" not in text[303] and "w303x3" in text[303]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in kept["repeated passages"])
    assert ids["source mix"] <= ids["repeated passages"] and len(kept["source mix"]) > len(ids["source mix"])
    assert sorted((r.position, r.doc_id) for r in kept["tokens"]) == sorted((r.position, r.doc_id) for r in kept["source mix"])


def test_the_result_keeps_the_training_order(spark, folder):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # else so few rows make one file
    try:
        found = corpus_pipeline.run(spark, folder)
    finally:
        spark.conf.unset(merging)
    files = {}
    for r in found.selectExpr("_metadata.file_name as file", "_metadata.row_index as at", "position", "n_tokens",
                              "length(token_ids) as size").collect():
        files.setdefault(r.file, []).append((r["at"], r.position))
        assert r.size == 4 * r.n_tokens > 0
    assert len(files) > 1  # ordered within and across files
    order = [p for name in sorted(files) for _, p in sorted(files[name])]
    assert order == sorted(order)
