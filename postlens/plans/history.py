"""Jobs on the history of downloads and on the spread of posts, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import tables as tb
from postlens.operators import history as H
from postlens.operators import search as Q
from postlens.operators import store as S
from postlens.operators import topics as O
from postlens.operators.joins import with_known_size
from postlens.plans.cleaning import word_lists
from postlens.plans.search import english_posts, posts


def _labels(spark: SparkSession, data_dir: str, ids: DataFrame) -> DataFrame:
    """``(_id, target)`` of the posts whose ``id`` is listed, as cleaning labels them."""
    raw = posts(spark, data_dir).select("id", "created_at", "full_text").join(ids.select("id").distinct(), "id", "left_semi")
    return S.clean_and_label(raw, *word_lists(spark, data_dir)).select("_id", "target")


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, fetched_at, search, n_landed, n_pos, n_neu, n_neg)``: what each past crawl's headline topic would
    newly have fetched at that moment, and the tone of these posts."""
    runs = with_known_size(O.extract_topics(tb.read_table(spark, data_dir, tb.NEWS_PAGES)).select("page_id", "fetched_at", "search"))
    topics = O.valid_topics(runs).select("search").distinct()
    matches = Q.match_topics(english_posts(spark, data_dir).select("id", "full_text"), topics)
    landed = with_known_size(H.next_run(with_known_size(matches), runs))
    labelled = _labels(spark, data_dir, landed)
    tones = (landed.join(labelled, landed["id"] == labelled["_id"], "left").groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_landed"), *(F.count_if(F.col("target") == t).alias(name)
                                               for name, t in (("n_pos", 1), ("n_neu", 0), ("n_neg", -1)))))
    return runs.join(tones, "page_id", "left").na.fill(0, ["n_landed", "n_pos", "n_neu", "n_neg"])


def missed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(search, id, created_at, full_text)``: English posts on a landed topic that its downloads passed over for
    good, since they only ask for newer ones. A backfill can fetch them."""
    landed = tb.read_table(spark, data_dir, tb.LANDED_POSTS).select("search", "id")
    matches = Q.match_topics(english_posts(spark, data_dir).select("id", "full_text"), landed.select("search").distinct())
    missed = with_known_size(H.missed_matches(matches, landed))
    return missed.join(posts(spark, data_dir).select("id", "created_at", "full_text"), "id").select(
        "search", "id", "created_at", "full_text")


def retweet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_id, n_retweets, n_authors, target)``: how far each original post spread through retweets, and its label."""
    reach = with_known_size(H.retweets_by_original(posts(spark, data_dir).select("id", "full_text", "user_id")))
    return (reach.join(_labels(spark, data_dir, reach.select(F.col("_id").alias("id"))), "_id", "left")
            .select("_id", "n_retweets", "n_authors", "target"))


# --- DuckDB statements, but for labels ---------------------------------------

RETWEETS_BY_ORIGINAL_SQL = """
WITH retweets AS (
  SELECT user_id, regexp_replace(full_text, '^(RT @[A-Za-z0-9_]+: )+', '') AS source FROM posts
  WHERE regexp_matches(full_text, '^RT @[A-Za-z0-9_]+: '))
SELECT o._id, count(*) AS n_retweets, count(DISTINCT user_id) AS n_authors
FROM retweets JOIN (SELECT full_text, min(id) AS _id FROM posts GROUP BY full_text) o ON o.full_text = source
WHERE source <> '' GROUP BY o._id
"""
