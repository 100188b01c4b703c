"""Jobs over a folder of tables, each (spark, data_dir) -> DataFrame with small columns to compare runs by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import bpe, language_model, manifest, mixing, pages, quality, repeats, resampling, rules, similarity, token_store, vectors
from postlens.session import scratch_path
from postlens.tables import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, and at which places of its order, a training run of one and a half times all words uses each document.

    Sources weigh 5, 2 and 1 in turn.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("n_words"))
    plan = mixing.with_places(mixing.planned(docs, size=F.col("n_words")))
    return plan.select("doc.doc_id", "size", "source_size", "target", "taken", "positions", "places")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page."""
    found = pages.with_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    learning = quality.in_training_fold(F.col("doc_id"))
    model = quality.fit(docs, read_table(spark, data_dir, "labels").where(learning))
    return (docs.select("doc_id", (~learning).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether base rules and learnt rules keep it."""
    found = rules.judged(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, directly or by links."""
    return similarity.similar_groups(read_table(spark, data_dir, "documents"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under the class-based model and a unigram estimate.

    Both learn from six sevenths of the documents.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.fit(docs.where(~held_out))
    return language_model.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that occur earlier."""
    found = repeats.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return found.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, directly or by links; one of each group is kept."""
    found = vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as checksums. folder holds the rank file."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = bpe.with_decoded(bpe.with_tokens(docs, folder), folder)
    return found.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark texts'; the others unranked."""
    found = resampling.resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


#: What a document's leaf in the manifest covers.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash of the whole collection and each document's proof, tried out on one document in seven as if altered."""
    docs = read_table(spark, data_dir, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, manifest.leaf_hash(
        [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in MANIFEST_FIELDS]))
    found = manifest.proved(docs, MANIFEST_FIELDS, carry={"altered": altered})
    return (found.withColumn("folded_root", manifest.folded(F.coalesce("altered", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("proof")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def stored_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the tokens of every document to a compressed store and read them back: where each begins, and a checksum.

    folder holds the tokenizer's definition.
    """
    place = scratch_path(spark, "token-store")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), place, end_id=1, folder=folder)
    return token_store.read_tokens(spark, place).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
