"""Classifier features and training."""

import hashlib

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from postlens.operators import learning as L
from postlens.plans import learning as plans

STORE = "_id BIGINT, full_text STRING, target INT"


def test_tokenizer_cases(spark):
    rows = spark.createDataFrame([(1, " A  b ", 0), (2, "", 0), (3, None, 0)], STORE)
    assert {r["_id"]: r["words"] for r in L.tokenize(rows).collect()} == {1: ["", "a", "", "b"], 2: [""]}


def test_bucket_examples_match_hashing_tf(spark):
    rows = spark.createDataFrame([(1, " good bad great", 0)], STORE)
    buckets = {r["bucket"]: r["tf"] for r in L.hashed_terms(rows).collect()}
    assert buckets == {52572: 1.0, 47896: 1.0, 14308: 1.0, 65262: 1.0}
    tf = HashingTF(numFeatures=L.NUM_FEATURES)
    assert [tf.indexOf(w) for w in ["", "good", "bad", "great"]] == [52572, 47896, 14308, 65262]


def test_idf_example(spark):
    # Ten made-up documents: 'a' in 5 of them, 'b' in 4, 'c' in all.
    docs = [(i, " ".join(w for w, n in (("a", 5), ("b", 4), ("c", 10)) if i < n), 1) for i in range(10)]
    table = {r["df"]: r["idf"] for r in L.idf_table(spark.createDataFrame(docs, STORE)).collect()}
    assert round(table[5], 6) == 0.606136 and table[4] == 0.0 and table[10] == 0.0


def test_label_index_example(spark):
    rows = spark.createDataFrame([(1, "x", 1), (2, "x", 1), (3, "x", 0), (4, "x", -1)], STORE)
    assert {r["target"]: r["label"] for r in L.label_index(rows).collect()} == {1: 0.0, -1: 1.0, 0: 2.0}


def test_split_rule_and_independence(spark):
    ids = list(range(-5, 300))
    rows = spark.createDataFrame([(i,) for i in ids], "_id BIGINT")
    got = {r["_id"]: r["split"] for r in L.assign_split(rows).collect()}
    for i in ids:
        h = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)
        assert got[i] == ("train" if h / 2 ** 32 < 0.8 else "test")
    again = {r["_id"]: r["split"] for r in L.assign_split(rows.repartition(7).where(F.col("_id") > 100)).collect()}
    assert all(got[i] == s for i, s in again.items())


def test_classifier_beats_majority_on_separable_rows(spark):
    # Made-up corpus: the target is decided by the words used.
    words = {1: "lovely sunny happy", -1: "awful rainy grim", 0: "table chair door"}
    rows = [(i, f"{words[t]} filler{i % 7}", t) for i, t in enumerate([1, -1, 0, 1] * 60)]
    df = spark.createDataFrame(rows, STORE)
    model = L.fit_model(L.training_rows(df))
    scored = L.predict(model, L.test_rows(df))
    acc = scored.select(F.avg((F.col("predicted_target") == F.col("target")).cast("double"))).first()[0]
    majority = scored.groupBy("target").count().agg(F.max("count")).first()[0] / scored.count()
    assert acc > majority
    unlabelled = L.predict_unlabelled(model, df.drop("target").limit(10))
    assert {r["predicted_target"] for r in unlabelled.collect()} <= {1, 0, -1}


def test_held_out_accuracy_beats_majority(spark, sf001):
    from postlens.plans import learning
    result = learning.train_and_evaluate(spark, sf001).first()
    scored = learning.predict(spark, sf001)
    majority = scored.groupBy("target").count().agg(F.max("count")).first()[0] / scored.count()
    assert result["n_test"] == scored.count() and result["accuracy"] > majority
    preview = learning.preview_predictions(spark, sf001).collect()
    assert [r["_id"] for r in preview] == sorted(r["_id"] for r in scored.orderBy("_id").limit(20).collect())


def made_up_store(spark, n):
    """Posts whose words tell their target, but for noise; ids two hours apart."""
    rows = [(i * 7_200_000 << 22, f"{['bad awful', 'so so', 'good great'][i % 3]} word{i % 17} word{i % 5}", i % 3 - 1 if i % 10 else 1)
            for i in range(n)]
    return rows + [(1, None, 1), (2, "text", None)]


def test_saved_model_predicts_what_the_fitted_one_did(spark, scratch):
    rows = spark.createDataFrame(made_up_store(spark, 300), STORE)
    older, newer = L.older_rows(L.usable(rows))
    assert older.count() == 240 and newer.count() == 60
    assert older.agg(F.max("_id")).first()[0] < newer.agg(F.min("_id")).first()[0]
    model = L.fit_model(older)
    loaded = L.save_model(model, f"{scratch}/model")
    fields = ["_id", "prediction", "predicted_target"]
    assert L.predict(loaded, newer).select(*fields).collect() == L.predict(model, newer).select(*fields).collect()


def test_accuracy_by_day_and_prediction_with_the_saved_model(spark, odd, scratch):
    spark.createDataFrame(made_up_store(spark, 300), STORE).write.parquet(f"{scratch}/labelled_posts.parquet")
    days = plans.model_accuracy_by_day(spark, scratch, f"{scratch}/model").orderBy("day").collect()
    # The first of the newer posts comes 240 * 2 hours after the ids' first day, 2010-11-04 01:42 UTC.
    assert str(days[0].day) == "2010-11-24" and [d.n_posts for d in days] == [12] * 5
    assert sum(d.n_correct for d in days) > 40 and all(d.accuracy == d.n_correct / d.n_posts for d in days)
    found = plans.predict_new_posts(spark, odd, f"{scratch}/model")
    assert found.where("model_target is null").count() == 0 and found.count() > 0


def test_cross_validation(spark, scratch):
    rows = made_up_store(spark, 120) + [(9, "alone in its class", 7)]
    spark.createDataFrame(rows, STORE).write.parquet(f"{scratch}/labelled_posts.parquet")
    train = L.training_rows(spark.createDataFrame(rows, STORE))
    n, right = L.cross_validated(train, strengths=(0.01, 5.0), folds=2)
    assert n == train.count() and n / 3 < right[0.01] <= n and right[5.0] <= right[0.01]
    # Whole pipelines, fold by fold, get as many rows right.
    here = F.pmod(F.xxhash64(F.lit(L.SEED), "_id"), F.lit(2)) == 0
    plain = [L.predict(L.fit_model(train.where(~x), 0.01), train.where(x)).where("predicted_target = target").count()
             for x in (here, ~here)]
    assert sum(plain) == L.cross_validated(train, (0.01,), 2)[1][0.01]
    table = plans.tune_classifier(spark, scratch, f"{scratch}/model", (0.01, 5.0)).collect()
    assert [r.strength for r in table] == [0.01, 5.0] and {r.n_rows for r in table} == {n}
    best = max(table, key=lambda r: (r.accuracy, r.strength))
    assert [r.strength for r in table if r.chosen] == [best.strength]
    assert L.PipelineModel.load(f"{scratch}/model").stages[-1].getRegParam() == best.strength
