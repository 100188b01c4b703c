"""A saved index of the posts that mention each word, so that frequent runs need not search all posts.

Rows ``(term, id, lang)`` lie in one folder a day of the posts' creation, sorted by term within each file. A run adds the
terms of new posts only, and a search reads the days after its topics' cursors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators.joins import with_known_size
from postlens.operators.search import posts_since, saved_cursors
from postlens.session import has_files

SCHEMA = "term STRING, id BIGINT, lang STRING, day DATE"
#: With no more topics than these, their terms are looked up in the files' statistics.
FEW_TOPICS = 1000


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """``(term, id, lang, day)``, one row per term and post."""
    return spark.read.schema(SCHEMA).parquet(root) if has_files(spark, root) else spark.createDataFrame([], SCHEMA)


def extend_index(posts: DataFrame, root: str) -> None:
    """Add the terms of ``posts`` (``id, full_text, lang``); what is in the index already is left as it is.

    Only the days of these posts are compared with the index. Null texts have no terms.
    """
    spark = posts.sparkSession
    day = T.utc_date(T.id_time("id")).alias("day")
    found = with_known_size(posts.where("id is not null and full_text is not null").select(
        F.explode(T.search_terms("full_text")).alias("term"), "id", "lang", day).dropDuplicates(["term", "id"]))
    first, last = found.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return
    known = read_index(spark, root).where(F.col("day").between(F.lit(first), F.lit(last))).select("term", "id")
    new = found.join(known, ["term", "id"], "left_anti")
    (new.repartition("day", F.pmod(F.xxhash64("term"), F.lit(16))).sortWithinPartitions("day", "term", "id")  # a busy day takes several tasks
     .write.mode("append").partitionBy("day").parquet(root))


def search_index(spark: SparkSession, root: str, topics: DataFrame, cursors: DataFrame) -> DataFrame:
    """``(search, id, lang)``: posts that mention a topic and are newer than its saved cursor."""
    topics = with_known_size(topics.select("search").distinct())
    bounds = topics.join(saved_cursors(cursors), "search", "left")
    since = bounds.agg(F.when(F.count("cursor") == F.count(F.lit(1)), T.utc_date(T.id_time(F.min("cursor"))))).first()[0]
    rows = read_index(spark, root)
    if since is not None:
        rows = rows.where(F.col("day") >= F.lit(since))
    names = [r["search"] for r in topics.limit(FEW_TOPICS + 1).collect()]
    if len(names) <= FEW_TOPICS:
        rows = rows.where(F.col("term").isin(names))
    matches = rows.withColumnRenamed("term", "search").join(topics, "search").select("search", "id", "lang")
    return posts_since(matches, cursors)
