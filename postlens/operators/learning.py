"""TF-IDF logistic-regression sentiment classifier with MLlib.

The model is a ``Pipeline`` of ``Tokenizer`` (lower-case, split on single
white-space characters), ``HashingTF`` (65,536 buckets, MurmurHash3 with seed
42), ``IDF`` (weights of buckets in fewer than 5 training rows are 0),
``StringIndexer`` (targets to class indexes, most frequent first) and
``LogisticRegression`` (at most 100 iterations, no regularisation by default).

Rows are split into training and test sets by a hash of their id, so the
split does not depend on partitioning, order or the other rows. The feature
tables (terms per bucket, document frequencies, class indexes) are also
exposed as DataFrames computed with the same MLlib stages, so they can be
inspected and tested at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.joins import with_known_size
from postlens.operators.ranking import ranked

SEED = 42
TRAIN_FRACTION = 0.8
NUM_FEATURES = 1 << 16
MIN_DOC_FREQ = 5
MAX_ITER = 100
TRAIN = "train"
TEST = "test"
#: Penalties on squared weights to choose from, and the folds that judge them.
STRENGTHS = (0.0, 0.001, 0.01, 0.1)
FOLDS = 5


def split_hash(key: Column, seed: int = SEED) -> Column:
    """First 8 hex digits of MD5('<seed>:<key>') over 2^32, a number in [0, 1)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(1 << 32))


def assign_split(rows: DataFrame, seed: int = SEED, fraction: float = TRAIN_FRACTION, key: str = "_id") -> DataFrame:
    """Add ``split``: 'train' when the id's hash is below ``fraction``, else 'test'."""
    return rows.withColumn("split", F.when(split_hash(F.col(key), seed) < fraction, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def usable(rows: DataFrame) -> DataFrame:
    """Rows with text and a target."""
    return rows.where(F.col("full_text").isNotNull() & F.col("target").isNotNull())


def training_rows(stored: DataFrame, seed: int = SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    return assign_split(usable(stored), seed, fraction).where(F.col("split") == TRAIN).drop("split")


def test_rows(stored: DataFrame, seed: int = SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    return assign_split(usable(stored), seed, fraction).where(F.col("split") == TEST).drop("split")


def feature_stages(num_features: int = NUM_FEATURES, min_doc_freq: int = MIN_DOC_FREQ):
    return [Tokenizer(inputCol="full_text", outputCol="words"),
            HashingTF(numFeatures=num_features, inputCol="words", outputCol="tf"),
            IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq)]


def tokenize(rows: DataFrame) -> DataFrame:
    """``(_id, words)`` for rows with text."""
    return feature_stages()[0].transform(rows.where(F.col("full_text").isNotNull())).select("_id", "words")


def hashed_terms(rows: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(_id, bucket, tf)``: the non-zero hashed term counts of each row's words.

    The sparse vectors of ``HashingTF`` are read through their stored fields
    (indices and values), so this stays in the JVM.
    """
    stages = feature_stages(num_features)
    tf = stages[1].transform(stages[0].transform(rows.where(F.col("full_text").isNotNull())))
    fields = F.unwrap_udt("tf")
    entries = F.arrays_zip(fields["indices"].alias("bucket"), fields["values"].alias("tf"))
    return tf.select("_id", F.inline(entries)).select("_id", F.col("bucket").cast("int"), F.col("tf").cast("double"))


def idf_table(train: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``(bucket, df, idf)`` over the training rows, as ``IDF`` computes them:
    ``ln((m + 1) / (df + 1))`` when ``df >= min_doc_freq``, else 0."""
    m = train.select(F.count(F.lit(1))).scalar()
    df = hashed_terms(train).groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = F.when(F.col("df") >= min_doc_freq, F.log((m + 1) / (F.col("df") + 1))).otherwise(F.lit(0.0))
    return df.select("bucket", "df", idf.cast("double").alias("idf"))


def label_index(train: DataFrame) -> DataFrame:
    """``(target, n_rows, label)``: class index of each training target, most
    frequent first, ties by the target's decimal string. The window runs over
    the per-target counts, one row per class."""
    counts = train.groupBy("target").agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.col("n_rows").desc(), F.col("target").cast("string"))
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def label_indexer() -> StringIndexer:
    """Targets to class indexes. Rows whose target was not seen in training are skipped later."""
    return StringIndexer(inputCol="target", outputCol="label", handleInvalid="skip")


def fit_model(train: DataFrame, reg_param: float = 0.0, max_iter: int = MAX_ITER) -> PipelineModel:
    """Fit tokenizing, hashing, IDF, label indexing and the classifier, in order,
    on ``train`` (``full_text``, ``target``). Unseen targets are skipped later."""
    classifier = LogisticRegression(maxIter=max_iter, regParam=reg_param)
    pipeline = Pipeline(stages=[*feature_stages(), label_indexer(), classifier])
    cached = train.select("full_text", "target").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Write a fitted model to a new folder and return it as loaded from there."""
    model.save(path)
    return PipelineModel.load(path)


def older_rows(rows: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Split rows by age: the ``percent`` in a hundred with the smallest ``_id``, and the newer ones.

    Only ids are ranked; the rows are then filtered by the last id of the older part.
    """
    order = with_known_size(ranked(rows.select("_id"), "_id"))
    last = order.where(F.col("rank") * 100 <= percent * order.count()).agg(F.max("_id")).first()[0]
    older = F.col("_id") <= last if last is not None else F.lit(False)
    return rows.where(older), rows.where(~older)


def cross_validated(train: DataFrame, strengths: Sequence[float] = STRENGTHS, folds: int = FOLDS,
                    seed: int = SEED) -> tuple[int, dict[float, int]]:
    """The number of training rows, and how many of them each penalty gets right when they are held out.

    A row's fold follows from its id. Document frequencies and classes are learnt anew for each fold, from the
    other folds only; they are the same for all penalties. A row whose target the others lack counts as wrong.
    """
    placed = with_known_size(train.select("_id", "full_text", "target").withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), "_id"), F.lit(folds))))
    right = dict.fromkeys(strengths, 0)
    for fold in range(folds):
        others, held_out = placed.where(F.col("fold") != fold), placed.where(F.col("fold") == fold)
        if others.isEmpty() or held_out.isEmpty():
            continue
        features = Pipeline(stages=[*feature_stages(), label_indexer()]).fit(others)
        known = features.transform(others).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Of equal size and independent of each other, so they share the cluster.
            with ThreadPool(len(strengths)) as pool:
                models = pool.map(inheritable_thread_target(
                    lambda strength: LogisticRegression(maxIter=MAX_ITER, regParam=strength).fit(known)), strengths)
        finally:
            known.unpersist()
        scored = features.transform(held_out).select("features", "label")
        for i, model in enumerate(models):
            scored = model.setPredictionCol(f"p{i}").setRawPredictionCol(f"r{i}").setProbabilityCol(f"q{i}").transform(scored)
        counts = scored.agg(*(F.count_if(F.col(f"p{i}") == F.col("label")) for i in range(len(strengths)))).first()
        right = {strength: right[strength] + n for strength, n in zip(strengths, counts)}
    return placed.count(), right


def class_targets(model: PipelineModel) -> list[str]:
    """Targets of the class indexes, as strings, in index order."""
    return list(model.stages[3].labels)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with a target seen in training, plus ``label``, ``prediction`` and the
    decoded ``predicted_target``."""
    scored = model.transform(rows)
    decode = IndexToString(inputCol="prediction", outputCol="_predicted", labels=class_targets(model))
    return decode.transform(scored).withColumn("predicted_target", F.col("_predicted").cast("int")).drop("_predicted")


def inference_model(model: PipelineModel) -> PipelineModel:
    """The fitted pipeline without its label indexer, for rows without a target."""
    return PipelineModel(stages=[s for i, s in enumerate(model.stages) if i != 3])


def predict_unlabelled(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows plus ``predicted_target``, the decoded class of the prediction."""
    scored = inference_model(model).transform(rows)
    decode = IndexToString(inputCol="prediction", outputCol="_predicted", labels=class_targets(model))
    return decode.transform(scored).withColumn("predicted_target", F.col("_predicted").cast("int")).drop("_predicted")
