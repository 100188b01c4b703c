"""Lexicon scoring: hand-derived cases on a made-up lexicon, and a
brute-force scorer over the whole stored corpus."""

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from postlens.operators.sentiment import label_of, label_texts, phrase_label_changes, score_texts

# A made-up lexicon and modifier list for the cases below.
LEXICON = [("great", 3.0), ("best", 3.0), ("love", 3.0), ("good", 2.0), ("bad", -2.0), ("stupid", -2.0),
           ("idiot", -2.0), ("worthless", -2.0), ("terrible", -3.0)]
MODIFIERS = [("not", "negator", -0.74), ("never", "negator", -0.74), ("dont", "negator", -0.74),
             ("very", "booster", 0.293), ("slightly", "booster", -0.293), ("but", "contrast", 1.5)]

# (text, pos, neg, label)
CASES = [
    ("good day", 0.75, 0.0, 1),
    ("terrible day", 0.0, 0.8, -1),
    ("plain day", 0.0, 0.0, 0),
    ("", 0.0, 0.0, 0),
    ("very good", 0.767, 0.0, 1),
    ("not good", 0.0, 0.713, -1),
    ("good but terrible", 0.235, 0.647, 1),
    ("good " + " ".join(["word"] * 57), 0.05, 0.0, 1),
    ("good " + " ".join(["word"] * 58), 0.049, 0.0, 0),
]


def tables(spark, lexicon=LEXICON, modifiers=MODIFIERS):
    return (spark.createDataFrame(lexicon, "token STRING, valence DOUBLE"),
            spark.createDataFrame(modifiers, "token STRING, kind STRING, weight DOUBLE"))


@pytest.mark.parametrize("partitioned", [False, True])
def test_scoring_cases(spark, partitioned):
    lexicon, modifiers = tables(spark)
    texts = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(CASES)] + [(99, None)],
                                  "_id BIGINT, full_text STRING")
    scored = {r["_id"]: r for r in score_texts(texts, lexicon, modifiers, ["_id"], partitioned=partitioned).collect()}
    for i, (_, pos, neg, _label) in enumerate(CASES):
        assert (scored[i]["pos"], scored[i]["neg"]) == (pos, neg), CASES[i][0]
    assert scored[99]["pos"] is None and scored[99]["compound"] is None
    labelled = {r["_id"]: r["target"] for r in label_texts(texts, lexicon, modifiers, ["_id"], partitioned=partitioned).collect()}
    assert labelled == {**{i: c[3] for i, c in enumerate(CASES)}, 99: None}


def test_only_known_words_are_sorted(spark):
    lexicon, modifiers = tables(spark)
    texts = spark.createDataFrame([(1, "a very good day")], "_id BIGINT, full_text STRING")
    plan = label_texts(texts, lexicon, modifiers, ["_id"], partitioned=True)._jdf.queryExecution().optimizedPlan().toString()
    below_window = plan[plan.index("+- Window"):]
    assert "+- Filter" in below_window[:below_window.index("Join LeftOuter")]


def test_texts_of_one_id_are_scored_together(spark):
    lexicon, modifiers = tables(spark)
    texts = spark.createDataFrame([(1, "very good"), (1, "very good"), (2, "good x day but bad"), (2, None)], "_id BIGINT, full_text STRING")
    scored = score_texts(texts, lexicon, modifiers, ["_id"]).collect()
    assert {tuple(r) for r in scored} == {(1, 0.781, 0.0, 0.219, 0.7972), (2, None, None, None, None)}


WHITESPACE = re.compile(r"[\t\n\x0b\x0c\r \x85\xa0  -     　]+")


def brute_force_scores(text, lexicon, modifiers, before=Decimal("0.5")):
    """Straightforward per-text implementation of the scoring rules."""
    if text is None:
        return None
    words = [w for w in WHITESPACE.split(text) if len(w) > 1]
    scales = [Decimal("1"), Decimal("0.95"), Decimal("0.9")]
    values = []
    for i, w in enumerate(words):
        if w not in lexicon:
            values.append(Decimal(0))
            continue
        v = lexicon[w]
        for d in range(1, 4):
            if i - d < 0 or words[i - d] in lexicon:
                continue
            kind, weight = modifiers.get(words[i - d], (None, None))
            if kind == "booster":
                v += weight * scales[d - 1] * (-1 if v < 0 else 1)
            elif kind == "negator":
                v *= weight
        values.append(v)
    contrast = [i for i, w in enumerate(words) if modifiers.get(w, (None,))[0] == "contrast"]
    if contrast:
        c = contrast[0]
        after = modifiers[words[c]][1]
        values = [v * before if i < c else v * after if i > c else v for i, v in enumerate(values)]
    p = sum((v + 1 for v in values if v > 0), Decimal(0))
    n = sum((1 - v for v in values if v < 0), Decimal(0))
    z = sum(1 for v in values if v == 0)
    total = p + n + z
    q = Decimal("0.001")
    share = (lambda x: float((x / total).quantize(q, ROUND_HALF_UP))) if total else (lambda x: 0.0)
    s = float(sum(values, Decimal(0)))
    compound = float(Decimal(s / (s * s + 15) ** 0.5).quantize(Decimal("0.0001"), ROUND_HALF_UP))
    return share(p), share(n), share(Decimal(z)), compound


@pytest.mark.parametrize("partitioned", [False, True])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_match_brute_force_on_stored_corpus(spark, data_root, folder, partitioned):
    d = f"{data_root}/{folder}"
    lexicon = spark.read.parquet(f"{d}/lexicon.parquet")
    modifiers = spark.read.parquet(f"{d}/modifiers.parquet")
    stored = spark.read.parquet(f"{d}/labelled_posts.parquet").select("_id", "full_text")
    lex = {r["token"]: Decimal(str(r["valence"])) for r in lexicon.collect()}
    mods = {r["token"]: (r["kind"], Decimal(str(r["weight"]))) for r in modifiers.collect()}
    got = {r["_id"]: r for r in score_texts(stored, lexicon, modifiers, ["_id"], partitioned=partitioned).collect()}
    texts = {r["_id"]: r["full_text"] for r in stored.collect()}
    assert set(got) == set(texts)
    mismatches = []
    for i, text in texts.items():
        want = brute_force_scores(text, lex, mods)
        row = got[i]
        have = None if row["pos"] is None else (row["pos"], row["neg"], row["neu"], row["compound"])
        if have != want:
            mismatches.append((text, have, want))
    assert not mismatches, mismatches[:3]


def test_label_threshold_is_a_parameter(spark):
    df = spark.createDataFrame([(0.04, 0.2), (0.3, 0.9), (0.0, 0.0)], "pos DOUBLE, neg DOUBLE")
    from pyspark.sql import functions as F
    labels = [r[0] for r in df.select(label_of(F.col("pos"), F.col("neg"), 0.25)).collect()]
    assert labels == [0, 1, 0]


def test_phrases_scored_as_a_whole(spark):
    lexicon, modifiers = tables(spark, LEXICON + [("kind", 2.0)], MODIFIERS + [("so", "booster", 0.293)])
    # Made-up texts with their labels, without and with phrases.
    cases = {"never so good": (-1, 1), "never this good": (-1, 1), "never so bad": (1, -1), "never so very good": (-1, 1),
             "least good": (1, -1), "at least good": (1, 1), "very least good": (1, 1), "never good": (-1, -1),
             "never x so good": (-1, 1), "kind of day": (1, 0), "kind a of day": (1, 0), "kind day": (1, 1), "so good never": (1, 1),
             "never was so good": (-1, -1), "of kind": (1, 1), "": (0, 0)}
    texts = spark.createDataFrame(list(enumerate(cases)), "_id BIGINT, full_text STRING")
    plain = label_texts(texts, lexicon, modifiers, ["_id"])
    assert {r.full_text: r.target for r in plain.collect()} == {t: a for t, (a, _) in cases.items()}
    whole = label_texts(texts, lexicon, modifiers, ["_id"], phrases=True)
    assert {r.full_text: r.target for r in whole.collect()} == {t: b for t, (_, b) in cases.items()}
    changed = phrase_label_changes(plain, lexicon, modifiers)
    assert {r.full_text: (r.target, r.phrase_target) for r in changed.collect()} == {t: x for t, x in cases.items() if x[0] != x[1]}
