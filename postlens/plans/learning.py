"""Classifier jobs over a data folder: the labelled store is the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import tables as tb
from postlens.functions import text as T
from postlens.operators import learning as L
from postlens.operators import store as S
from postlens.operators.joins import with_known_size
from postlens.plans.cleaning import raw_landed, word_lists
from postlens.session import scratch_path

PREVIEW_ROWS = 20


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.LABELLED_POSTS).select(*S.STORE_COLUMNS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_id, split)`` for every stored post."""
    return L.assign_split(stored(spark, data_dir).select("_id")).select("_id", "split")


TRAIN_TEST_SPLIT_SQL = """
SELECT _id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8
                 THEN 'train' ELSE 'test' END AS split
FROM labelled_posts
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_id, words)``: the classifier's word lists of stored text."""
    return L.tokenize(stored(spark, data_dir))


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_id, bucket, tf)``: hashed term counts of stored text."""
    return L.hashed_terms(stored(spark, data_dir))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(bucket, df, idf)`` fitted on the training rows."""
    return L.idf_table(L.training_rows(stored(spark, data_dir)))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(target, n_rows, label)`` of the training rows."""
    return L.label_index(L.training_rows(stored(spark, data_dir)))


def _fitted(spark: SparkSession, data_dir: str):
    rows = stored(spark, data_dir)
    return L.fit_model(L.training_rows(rows)), rows


def fit_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the whole pipeline on the training rows and save it for later use; one row per stage
    of the saved model: ``(position, stage, uid)``."""
    model, _ = _fitted(spark, data_dir)
    model = L.save_model(model, model_path or scratch_path(spark, "model"))
    rows = [(i, type(s).__name__, s.uid) for i, s in enumerate(model.stages)]
    return spark.createDataFrame(rows, "position INT, stage STRING, uid STRING")


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier; one row per class: ``(label, target, intercept,
    n_nonzero_weights, n_iterations)``."""
    model, _ = _fitted(spark, data_dir)
    lr = model.stages[-1]
    targets = L.class_targets(model)
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    iterations = lr.summary.totalIterations if lr.hasSummary else None
    if matrix.shape[0] == 1 and len(targets) == 2:
        # Binomial model: one row of weights, for class 1.
        rows = [(1.0, int(targets[1]), float(intercepts[0]), int((matrix[0] != 0).sum()), iterations)]
    else:
        rows = [(float(i), int(targets[i]), float(intercepts[i]), int((matrix[i] != 0).sum()), iterations)
                for i in range(matrix.shape[0])]
    return spark.createDataFrame(rows, "label DOUBLE, target INT, intercept DOUBLE, n_nonzero_weights INT, "
                                       "n_iterations INT")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = _fitted(spark, data_dir)
    return L.predict(model, L.test_rows(rows))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_id, target, label, prediction, predicted_target)`` of the held-out rows."""
    return predictions(spark, data_dir).select("_id", "target", "label", "prediction", "predicted_target")


def preview_predictions(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` held-out predictions with the smallest ids."""
    scored = predictions(spark, data_dir)
    return scored.select("_id", "full_text", "target", "predicted_target").orderBy("_id").limit(n)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(target, predicted_target, n_rows)`` over the held-out rows."""
    scored = predictions(spark, data_dir)
    return scored.groupBy("target", "predicted_target").agg(F.count(F.lit(1)).alias("n_rows"))


def evaluated(corpus: DataFrame, preview: int = PREVIEW_ROWS) -> DataFrame:
    """Train on a corpus and judge the model on its held-out rows: ``(n_train, n_test, accuracy)``.

    Shows sample predictions and prints the accuracy to two decimals.
    """
    train = L.training_rows(corpus)
    scored = with_known_size(L.predict(L.fit_model(train), L.test_rows(corpus)).select(
        "_id", "full_text", "target", "predicted_target"))
    scored.orderBy("_id").show(preview, truncate=60)
    agreed = F.count_if(F.col("predicted_target") == F.col("target"))
    result = with_known_size(scored.agg(F.count(F.lit(1)).alias("n_test"), agreed.alias("agreed")).select(
        train.select(F.count(F.lit(1))).scalar().alias("n_train"), "n_test",
        F.try_divide("agreed", "n_test").cast("double").alias("accuracy")))
    accuracy = result.first()["accuracy"]
    print("Accuracy:", "n/a" if accuracy is None else f"{accuracy:.2f}")
    return result


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_train, n_test, accuracy)`` of the classifier on held-out rows."""
    return evaluated(stored(spark, data_dir))


def model_accuracy_by_day(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """``(day, n_posts, n_correct, accuracy)``: how a model saved when the oldest 80% of the stored posts were known
    does on newer ones, by the day of their creation. A falling accuracy says that it is time to train again."""
    older, newer = L.older_rows(L.usable(stored(spark, data_dir)))
    if older.isEmpty():
        return spark.createDataFrame([], "day DATE, n_posts BIGINT, n_correct BIGINT, accuracy DOUBLE")
    model = L.save_model(L.fit_model(older), model_path or scratch_path(spark, "model"))
    scored = L.predict(model, newer).withColumn("day", T.utc_date(T.id_time("_id")))
    return (scored.groupBy("day").agg(F.count(F.lit(1)).alias("n_posts"),
                                      F.count_if(F.col("predicted_target") == F.col("target")).alias("n_correct"))
            .withColumn("accuracy", (F.col("n_correct") / F.col("n_posts")).cast("double")))


def tune_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None,
                    strengths: Sequence[float] = L.STRENGTHS) -> DataFrame:
    """``(strength, n_rows, accuracy, chosen)``: the penalties on squared weights, compared by cross-validation.

    The most accurate one is chosen, the larger on a tie, and the model refitted with it on all training rows is saved.
    """
    train = L.training_rows(stored(spark, data_dir))
    n_rows, right = L.cross_validated(train, strengths)
    best = max(right, key=lambda strength: (right[strength], strength))
    if n_rows:
        L.save_model(L.fit_model(train, best), model_path or scratch_path(spark, "model"))
    rows = [(strength, n_rows, right[strength] / n_rows if n_rows else None, strength == best) for strength in right]
    return spark.createDataFrame(rows, "strength DOUBLE, n_rows BIGINT, accuracy DOUBLE, chosen BOOLEAN")


def predict_new_posts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """``(_id, full_text, lexicon_target, model_target)`` for the landed posts, with the model
    saved at ``model_path`` or else one trained on the whole stored corpus."""
    model = PipelineModel.load(model_path) if model_path else L.fit_model(L.usable(stored(spark, data_dir)))
    lexicon, modifiers = word_lists(spark, data_dir)
    new_rows = S.clean_and_label(raw_landed(spark, data_dir), lexicon, modifiers)
    scored = L.predict_unlabelled(model, new_rows.withColumnRenamed("target", "lexicon_target"))
    return scored.select("_id", "full_text", "lexicon_target", F.col("predicted_target").alias("model_target"))
