"""Operations on whole texts against plain Python versions, on small invented documents."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlens.llm import language_model, mixing, quality, repeats, rules, similarity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string"


def invented():
    """Copies, near copies, shared passages, repeated lines, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))
    passage, base = prose(60), prose(150)
    texts = [None, "", " \n\t ", "one", "One", "two words", "a b c d", "A B c d", "a b c d e", prose(3000)]
    texts += [prose(rng.randint(20, 200)) for _ in range(25)]
    texts += [prose(rng.randint(5, 40)) + "\n" + passage + " " + prose(rng.randint(5, 40)) for _ in range(15)]
    for _ in range(25):
        edited = base.split()
        for _ in range(rng.randint(0, 6)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    texts += [base, base, base.upper(), "x y z " * 40, "é ü   　 ñ " * 12]
    rng.shuffle(texts)
    return [(i * 7 % 1009, t, None, rng.choice(["s1", "s1", "s1", "s2", "s3", None]), None, "clash", "clash")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def groups_by_all_pairs(rows):
    """doc_id -> (shingles, smallest linked doc_id), comparing every pair."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of(text.lower() if text and text.isascii() else text)
        sets[doc_id] = set(zip(*(words[i:] for i in range(5)))) if len(words) >= 5 else {tuple(words)} - {()}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def test_similar_groups_match_all_pairs(docs, rows):
    expected = groups_by_all_pairs(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs).collect()} == expected
    kept = {r.doc_id for r in similarity.keep_one_of_each_group(docs).collect()}
    assert kept == {d for d, (_, group) in expected.items() if group == d}


def test_rows_without_an_id_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    found = similarity.similar_groups(docs).collect()
    assert sorted(map(str, map(tuple, found))) == ["(1, 2, 1)", "(2, 2, 1)", "(None, 0, None)", "(None, 2, None)"]
    kept = similarity.keep_one_of_each_group(docs).collect()
    assert sorted(map(str, map(tuple, kept))) == ["(1, 'a b c d e f')", "(None, 'a b c d e f')", "(None, None)"]


def test_shingles_are_compared_by_their_whole_hashes(spark):
    # The upper 40 bits of these two shingles' hashes are equal.
    docs = spark.createDataFrame([(1, "a b c d 1871983"), (2, "a b c d 3899057"), (3, "a b c d 1871983")], "doc_id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    assert [tuple(r) for r in similarity._links(pairs, docs, 5, 75).collect()] == [(1, 3)]


def test_outlines_tell_long_texts_apart(spark):
    rng = random.Random(3)
    one, other = ([f"w{rng.randrange(5000)}" for _ in range(8000)] for _ in range(2))
    longer = one + other[:400]  # long enough for an outline with more bins
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate((one, other, longer))], "doc_id long, text string")
    _, outlines = similarity._members(docs, 5)
    assert len({len(r.outline) for r in outlines.collect()}) == 2
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [tuple(r) for r in similarity._alike(pairs, outlines, 75).collect()] == [(0, 2)]
    groups = {r.doc_id: r.component_id for r in similarity.similar_groups(docs).collect()}
    assert groups == {0: 0, 1: 1, 2: 0}


def test_copies_that_link_only_through_other_copies(spark):
    """Copies altered so much that many are near the threshold, to their common text and to each other."""
    rng = random.Random(11)
    base = [f"w{rng.randrange(300)}" for _ in range(150)]
    texts = [list(base) for _ in range(250)]
    for i, words in enumerate(texts[1:], 1):
        if i % 5 == 0:  # alters an altered copy further
            words[:] = texts[rng.randrange(i)]
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(300)}"
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    rng.shuffle(rows)
    expected = groups_by_all_pairs(rows)
    assert 1 < len({group for _, group in expected.values()}) < 200
    found = similarity.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected


def test_repeats_are_cut_at_every_later_place(docs, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g], text)
    found = repeats.without_repeats(docs)
    assert found.columns == [*docs.columns, "repeats"]
    for r in found.collect():
        n, cut, kept, text = expected[r.doc_id]
        assert (r.repeats.n_words, r.repeats.n_removed, words_of(r.text)) == (n, cut, kept)
        assert cut or r.text == text


def test_the_first_of_repeated_rows_keeps_its_text(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (1, a), (1, a), (2, b), (2, c), (3, "short one"), (3, "short one"), (4, b), (None, a), (None, a)]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    expected = sorted([(1, a), (1, ""), (1, ""), (2, b), (2, c), (3, "short one"), (3, "short one"), (4, ""), (0, a), (0, a)])
    for parts in (1, 5):
        found = repeats.without_repeats(docs.repartition(parts)).collect()
        assert sorted((r.doc_id or 0, r.text) for r in found) == expected
    kept = docs.where("doc_id < 4")
    for stage in (corpus_pipeline.drop_similar, corpus_pipeline.cut_repeats):
        kept = stage(spark, kept, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [x for x in expected if 0 < x[0] < 4]


def test_unigram_scores_and_probabilities(docs, rows):
    model = language_model.fit(docs.where("doc_id % 3 != 0"))
    counts = Counter()
    tokens = {d: words_of(t.lower() if t and t.isascii() else t) + [None] for d, t, *_ in rows}
    for d, words in tokens.items():
        if d % 3:
            counts.update(words)
    total, size = sum(counts.values()), len(counts)
    assert (model.train_tokens, model.vocabulary) == (total, size)
    found = language_model.scored(docs, model).collect()
    assert len(found) == len(rows)
    for r in found:
        words = tokens[r.doc_id]
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in words))
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert r.score < 0
    assert (10 ** model.step).sum(axis=1) == pytest.approx(1)


def test_rare_words_are_joined_by_count(docs):
    few = language_model.scored(docs, language_model.fit(docs, frequent=20)).collect()
    many = {r.doc_id: r.base_score for r in language_model.scored(docs, language_model.fit(docs)).collect()}
    assert all(r.base_score == pytest.approx(many[r.doc_id]) for r in few)


def test_text_statistics(docs, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    for r in rules.text_statistics(docs).collect():
        words = texts[r.doc.doc_id].encode().split()
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.word_chars == sum(len(w.decode()) for w in words)


def test_rules_single_out_marked_documents(spark):
    # Made-up prose, a third of it with signs strewn in; those are labelled poor.
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(999)}" + ("###" if i % 3 == 0 else "") for _ in range(80)) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(300)], "doc_id long, quality int")
    assert all(r.kept == (r.doc.doc_id % 3 != 0) for r in rules.judged(docs, labels).collect())
    assert all(r.kept for r in rules.judged(docs, labels.limit(0)).collect())
    model = quality.fit(docs, labels.where("doc_id < 200"))
    scores = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 3 != 0) for r in scores if r.doc_id >= 200)


def test_rules_single_out_a_rare_kind(spark):
    # Made-up counts: one text in 200 is full of signs; one in 20 is poor without any trace in the counts.
    rng = random.Random(8)
    rows = [(1000, rng.randint(4000, 6000), rng.randint(1000, 1400) if i % 200 < 1 else rng.randint(0, 900), 50, 9, 0, 0,
             i % 200 < 1 or rng.random() < 0.05, i // 200 % 4 == 0) for i in range(8000)]
    table = spark.createDataFrame(rows, "n_words long, word_chars long, n_symbols long, n_capitals long, n_lines long, "
                                        "n_dup_lines long, n_repeat_words long, poor boolean, prune boolean")
    kept = table.select("n_symbols", rules.verdict(rules.learn_rules(table)).alias("kept")).collect()
    assert not any(r.kept for r in kept if r.n_symbols >= 1000)
    assert sum(not r.kept for r in kept if r.n_symbols < 1000) < 40


def test_attention_gradients():
    import numpy as np
    rng = np.random.default_rng(1)
    x, first, good = rng.random((9, quality.WIDTH)), np.array([0, 1, 4, 9]), np.array([1.0, 0.0, 1.0])
    model = quality.learn(x, first, good, epochs=1)

    def loss():
        p = model.forward(x, first)["score"]
        return -np.mean(good * np.log(p) + (1 - good) * np.log(1 - p))

    for name, gradient in model.gradients(x, first, good).items():
        weight, at = model.weights[name], tuple(0 for _ in model.weights[name].shape)
        old = weight[at]
        weight[at] = old + 1e-5
        up = loss()
        weight[at] = old - 1e-5
        assert gradient[at] == pytest.approx((up - loss()) / 2e-5, abs=1e-6), name
        weight[at] = old


def test_mix_meets_its_targets(docs, rows):
    plan = mixing.planned(docs).collect()
    total = sum(len(words_of(r[1])) for r in rows)
    assert len(plan) == len(rows)
    assert sum({r.doc.source: r.target for r in plan}.values()) == pytest.approx(1.5 * total)
    longest = max(len(words_of(r[1])) for r in rows)
    for source in {r[3] for r in rows}:
        own = [r for r in plan if r.doc.source == source]
        assert own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= longest
    assert all(r.taken == r["size"] * len(r.positions) and all(0 <= p <= 1 for p in r.positions) for r in plan)
    mix = mixing.mixed(docs)
    assert mix.columns == [*docs.columns, "position"] and mix.count() == sum(len(r.positions) for r in plan)
    order = [r.position for r in mix.collect()]
    assert order == sorted(order) == sorted(p for r in plan for p in r.positions)


def test_places_number_the_training_order(docs):
    plan = mixing.with_places(mixing.planned(docs)).collect()
    assert len(plan) == docs.count()
    uses = sorted((place, position) for r in plan for place, position in zip(r.places, sorted(r.positions), strict=True))
    assert [place for place, _ in uses] == list(range(1, len(uses) + 1))
    assert [position for _, position in uses] == sorted(position for _, position in uses)


def test_schedules_move_sources_in_time(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'a b c' as text", "if(id % 2 = 0, 'early', 'late') as source")
    early, late = ((0.0, 2.0), (1.0, 0.01)), ((0.0, 0.01), (1.0, 2.0))
    plan = mixing.planned(docs, (early, late), share=1.0).select("doc.source", F.explode("positions").alias("p"))
    mean = dict(plan.groupBy("source").agg(F.avg("p")).collect())
    assert mean["early"] == pytest.approx(1 / 3, abs=0.02) and mean["late"] == pytest.approx(2 / 3, abs=0.02)


def test_empty_tables(nothing, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert similarity.similar_groups(nothing).count() == 0
    assert repeats.without_repeats(nothing).count() == 0
    assert mixing.planned(nothing).count() == 0
    assert rules.judged(nothing, labels).count() == 0
    assert quality.without_poor(nothing, labels).count() == 0
    assert language_model.scored(nothing, language_model.fit(nothing)).count() == 0
