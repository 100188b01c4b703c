"""A training corpus from raw documents, in five stages that each work on what the one before has kept.

Each stage is a function of (spark, docs, data folder). Its result is written as Parquet and read again as the next
stage's documents, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import bpe, mixing, quality, repeats, similarity
from postlens.session import scratch_path
from postlens.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Null and empty texts are scored too; repeated rows score alike."""
    return quality.without_poor(docs, read_table(spark, sf_dir, "labels"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Null and empty texts are like no other and stay, and so do rows without a doc_id. Repeated rows of one doc_id share
    its fate; the next stage cuts all but the first.
    """
    return similarity.keep_one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier. Their n_chars follows the text.

    No row is dropped: null texts stay null, and what repeats as a whole is left with an empty text.
    """
    found = repeats.without_repeats(docs, counts=None)
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for, with their `position` in training.

    Documents without words are never used. The rows are sorted by the last stage, as files don't keep an order.
    """
    return mixing.mixed(docs, in_order=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """position, doc_id, source, token_ids and n_tokens of each document, in training order."""
    return bpe.with_tokens(docs.orderBy("position", "doc_id")).select("position", "doc_id", "source", "token_ids", "n_tokens")


STAGES = [
    ("quality classifier", drop_poor),
    ("near duplicates", drop_similar),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder. Sort the result by position to read it in training order."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        place = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
