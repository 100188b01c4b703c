"""Scheduled runs with their file inputs and outputs.

These are the pipeline's entry points as a data team runs them: each reads
its input files, does its work as one Spark job, and writes its output so
that a rerun (after a failure, or on the same files) gives the same result.

* ``extract_topics_run``: news pages -> one JSON Lines topic snapshot per stamp.
* ``download_run``: newest snapshot's topics -> page files of matching posts,
  plus each topic's new cursor, so a restarted run resumes after it.
* ``label_run``: landed page files -> labelled rows upserted into the store.
* ``topic_sentiment_run``: pages -> topics -> 100 newest posts each -> labels,
  upserted into the store, in one job.
* ``train_run``: the store's current version -> model, sample predictions and
  held-out accuracy.

``all_runs`` does the first three and the last in turn.

A scheduler triggers them (every minute in the original deployment, without
catching up missed runs); ``streaming.jobs.label_stream`` is the streaming
form of ``label_run``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import tables as tb
from postlens.operators import search as Q
from postlens.operators import store as S
from postlens.operators import topics as O
from postlens.operators.joins import with_known_size
from postlens.plans.landing import run_stamp
from postlens.plans.learning import evaluated
from postlens.session import has_files
from postlens.sources import pages as P
from postlens.sources import snapshots
from postlens.sources import store as V

CURSOR_SCHEMA = "search STRING, newest_id BIGINT, saved_at TIMESTAMP"


def extract_topics_run(spark: SparkSession, news_pages: DataFrame, snapshot_root: str,
                       site: str = O.DEFAULT_SITE) -> DataFrame:
    """Write the site's headline topics as snapshots; returns the topic rows.

    A page without a lead headline yields the empty topic, not a failure.
    """
    topics = O.extract_topics(news_pages, site).cache()
    snapshots.write_topics(topics, snapshot_root)
    return topics


def download_run(spark: SparkSession, snapshot_root: str, posts: DataFrame, cursor_root: str,
                 landing_root: str, stamp: str | None = None, lang: str = Q.DEFAULT_LANG) -> DataFrame:
    """Land the newest snapshot's matches newer than the saved cursors.

    Pages of 100, newest first, are written as JSON array files under the run's
    UTC stamp; then each topic's largest landed id is appended to the cursor
    table. A run that stops before saving cursors lands the same pages again
    on restart (under a new stamp); one that saved them resumes after them.
    """
    stamp = stamp or run_stamp()
    written = snapshots.read_topics(spark, snapshot_root).select(F.col("stamp").cast("bigint").alias("stamp"),
                                                                 "search")
    topics = O.latest_topics(written).select("search")
    english = Q.filter_language(posts, lang)
    if "user" not in english.columns:
        english = english.withColumn("user", F.struct(F.col("user_id").alias("id"),
                                                      F.lit(None).cast("string").alias("screen_name")))
    fields = ("created_at", "full_text", "id_str", "lang", "user")
    matches = Q.match_topics(english.select("id", *fields), topics, carry=fields)
    cursors = spark.read.schema(CURSOR_SCHEMA).parquet(cursor_root) if has_files(spark, cursor_root) \
        else spark.createDataFrame([], CURSOR_SCHEMA)
    paged = Q.paginate(Q.posts_since(matches, cursors.select("search", "newest_id"))).cache()
    landed = paged.select(F.lit(f"tweets_{stamp}.json").alias("file_name"), "search", "page", "seq", "id", *fields)
    P.write_post_pages(landed, landing_root, stamp)
    saved_at = datetime.strptime(stamp, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
    new_cursors = paged.groupBy("search").agg(F.max("id").alias("newest_id")).withColumn(
        "saved_at", F.lit(saved_at).cast("timestamp"))
    new_cursors.write.mode("append").parquet(cursor_root)
    return paged.select("search", "page", "seq", "id", "created_at", "full_text")


def label_run(spark: SparkSession, page_pattern: str, store_root: str, lexicon: DataFrame, modifiers: DataFrame,
              initial_store: DataFrame | None = None) -> int:
    """Clean and label every post of the page files matching ``page_pattern``
    and upsert them into the store; returns the new store version.

    Rerunning over the same files leaves the store's content unchanged.
    """
    raw = P.read_posts(spark, page_pattern)
    return V.upsert_into_store(spark, store_root, with_known_size(S.clean_and_label(raw, lexicon, modifiers)),
                               initial=initial_store)


def topic_sentiment_run(spark: SparkSession, news_pages: DataFrame, posts: DataFrame, store_root: str,
                        lexicon: DataFrame, modifiers: DataFrame, site: str = O.DEFAULT_SITE,
                        k: int = Q.PAGE_SIZE, initial_store: DataFrame | None = None) -> DataFrame:
    """Headline topics, their ``k`` newest English posts, cleaned and labelled,
    upserted into the store. Returns ``(search, _id, full_text, target)``."""
    topics = O.extract_topics(news_pages, site).select("search").where(O.has_text("search")).distinct()
    english = Q.filter_language(posts)
    kept = Q.newest_matches(Q.match_topics(english.select("id", "full_text"), topics), k).select("search", "id")
    kept = with_known_size(kept)  # read twice: ids to label, then the join back
    raw = english.select("id", "created_at", "full_text").join(kept.select("id").distinct(), "id", "left_semi")
    labelled = with_known_size(S.clean_and_label(raw, lexicon, modifiers))
    V.upsert_into_store(spark, store_root, labelled, initial=initial_store)
    return kept.join(labelled, kept["id"] == labelled["_id"]).select("search", "_id", "full_text", "target")


def train_run(spark: SparkSession, store_root: str, preview: int = 20) -> DataFrame:
    """Train on the store's current version and report held-out accuracy.

    Prints sample predictions and the accuracy to two decimals; returns
    ``(n_train, n_test, accuracy)``.
    """
    corpus = V.read_store(spark, store_root)
    if corpus is None:
        raise ValueError(f"no complete store version under {store_root}")
    return evaluated(corpus, preview)


def all_runs(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Topics, search, labels and training in turn, with their files under ``root``.

    Tables come from ``data_dir``; its labelled posts start an empty store. Run
    again over the same ``root``, it lands only posts newer than the cursors.
    Returns what ``train_run`` does.
    """
    def table(name: str) -> DataFrame:
        return tb.read_table(spark, data_dir, name)

    extract_topics_run(spark, table(tb.NEWS_PAGES), f"{root}/snapshots").unpersist()
    download_run(spark, f"{root}/snapshots", table(tb.POSTS), f"{root}/cursors", f"{root}/landing").unpersist()
    label_run(spark, f"{root}/landing", f"{root}/store", table(tb.LEXICON), table(tb.MODIFIERS),
              initial_store=table(tb.LABELLED_POSTS).select("_id", "full_text", "target"))
    return train_run(spark, f"{root}/store")
