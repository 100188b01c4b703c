"""One whole run of the schedule, from crawled pages to the labelled store.

A scheduler starts ``scheduled_run`` every minute, one run at a time. Each run has its own folder:

    <root>/run=<n>/topics      the run's topics as one snapshot, named by its stamp
    <root>/run=<n>/pages       each page of up to 100 new posts as one JSON array file
    <root>/run=<n>/cursors     each topic's largest landed id
    <root>/run=<n>/record      what the run did, written last
    <root>/labelled            the store, as the changes of each run

The record publishes a run. Later runs and readers go by published runs only, so the files, cursors and store of a run
count together or not at all. When a step fails, the later ones don't start; the next run begins where the last published
one ended, under a new number.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import tables as tb
from postlens.operators import search as Q
from postlens.operators import topics as O
from postlens.operators.store import STORE_COLUMNS
from postlens.plans.landing import run_stamp
from postlens.session import scratch_path
from postlens.sources import pages, snapshots
from postlens.sources.labelled import LabelledStore

CURSORS = "search STRING, newest_id BIGINT"
TABLES = (tb.NEWS_PAGES, tb.POSTS, tb.TOPIC_CURSORS, tb.LANDED_POSTS, tb.LABELLED_POSTS, tb.LEXICON, tb.MODIFIERS)


def run_folders(spark: SparkSession, root: str) -> dict[int, bool]:
    """The number of each run begun under ``root``, and whether it was published."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return {int(p.getName()[4:]): fs.exists(p.suffix("/record/_SUCCESS")) for p in runs if p.getName().startswith("run=")}


def write_topics(news_pages: DataFrame, place: str, stamp: str, site: str) -> DataFrame:
    """Write the site's headline topics as the run's snapshot; returns those that can be searched."""
    found = O.extract_topics(news_pages, site).select("search").distinct()
    snapshots.write_topics(found.select(F.lit(stamp).alias("stamp"), "search"), f"{place}/topics")
    written = snapshots.read_topics(news_pages.sparkSession, f"{place}/topics")
    return O.valid_topics(written).select("search")


def land_posts(posts: DataFrame, topics: DataFrame, cursors: DataFrame, place: str, stamp: str) -> int:
    """Land each topic's posts newer than its cursor as page files; returns how many there are."""
    if "user" not in posts.columns:
        posts = posts.withColumn("user", F.struct(F.col("user_id").alias("id"), F.lit(None).cast("string").alias("screen_name")))
    found = Q.new_pages(posts.select(*pages.PAGE_FIELDS), topics, cursors)
    pages.write_post_pages(found.withColumn("file_name", F.lit(f"tweets_{stamp}.json")), f"{place}/pages", stamp)
    return pages.read_page_files(posts.sparkSession, f"{place}/pages").count()


def save_cursors(cursors: DataFrame, place: str) -> None:
    """Write each topic's largest landed id, of this run or an earlier one."""
    landed = pages.read_page_files(cursors.sparkSession, f"{place}/pages").select("search", F.col("id").alias("newest_id"))
    newest = Q.saved_cursors(cursors.select("search", "newest_id").unionByName(landed))
    newest.withColumnRenamed("cursor", "newest_id").write.parquet(f"{place}/cursors")


def publish(spark: SparkSession, place: str, stamp: str, n_topics: int, n_landed: int) -> None:
    """Write the run's record, which makes all it did count."""
    record = spark.createDataFrame([(stamp, n_topics, n_landed)], "stamp STRING, n_topics BIGINT, n_landed BIGINT")
    record.coalesce(1).write.json(f"{place}/record")


def scheduled_run(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, stamp: str | None = None,
                  site: str = O.DEFAULT_SITE) -> DataFrame:
    """Do one run and return the labelled store after it, ``(_id, full_text, target)``.

    ``tables`` holds the input by table name. Its cursors, landed posts and labelled posts are where the first run under
    ``root`` starts; later runs continue from the last published one. Without a topic that can be searched the run stops:
    nothing lands, and the store stays as it is. A run that finds no new posts leaves the store as it is, too.
    """
    stamp = stamp or run_stamp()
    begun = run_folders(spark, root)
    published = {n for n, done in begun.items() if done}
    run = max(begun, default=-1) + 1
    place = f"{root}/run={run}"
    store = LabelledStore(spark, f"{root}/labelled", tables[tb.LABELLED_POSTS].select(*STORE_COLUMNS), tables[tb.LEXICON],
                          tables[tb.MODIFIERS], published | {run})

    topics = write_topics(tables[tb.NEWS_PAGES], place, stamp, site)
    n_topics = topics.count()
    if not n_topics:
        return store.read()
    cursors = (spark.read.schema(CURSORS).parquet(f"{root}/run={max(published)}/cursors") if published
               else tables[tb.TOPIC_CURSORS])
    n_landed = land_posts(tables[tb.POSTS], topics, cursors, place, stamp)
    save_cursors(cursors, place)
    raw = [pages.read_posts(spark, f"{place}/pages/*/*.txt")] if n_landed else []
    if not published:
        raw.append(tables[tb.LANDED_POSTS].select("id", "created_at", "full_text"))
    if raw:
        store.update(raw[0] if len(raw) == 1 else raw[0].unionByName(raw[1]), run)
    publish(spark, place, stamp, n_topics, n_landed)
    return store.read()


def one_scheduled_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One run over a data folder, from the state that its tables hold; ``root`` keeps the files of repeated runs."""
    tables = {name: tb.read_table(spark, data_dir, name) for name in TABLES}
    return scheduled_run(spark, tables, root or scratch_path(spark, "scheduled-run"))
