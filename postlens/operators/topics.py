"""Headline topics and topic snapshots.

A headline job reads crawled news pages, keeps the configured site's pages,
takes the first word of each page's lead headline as a search topic and writes
the topics as a snapshot named by its UTC stamp. A download job later picks the
topics of the newest snapshot. Snapshot files are handled as rows of
``(file_name, line_no, line)``, which is what a text read of the snapshot
folder gives (see ``postlens.sources.snapshots``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.functions.html import lead_headline

# Site whose pages carry the headline topics.
DEFAULT_SITE = "https://www.worldwire.example/en"
SNAPSHOT_PREFIX = "genericspider_"


def filter_pages(pages: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Pages whose URL contains ``site`` anywhere (case-sensitive)."""
    return pages.where(F.col("url").contains(site))


def extract_headlines(pages: DataFrame, container_tag: str = "div", container_class: str = "carouselTeaser",
                      heading_tag: str = "h2") -> DataFrame:
    """``(page_id, headline)``: the lead headline of each page, NULL if none."""
    return pages.select("page_id", lead_headline(F.col("html"), container_tag, container_class,
                                                 heading_tag).alias("headline"))


def headline_topics(pages: DataFrame, **selectors) -> DataFrame:
    """``(page_id, headline, search)``: each page's one-word topic ('' if none)."""
    return (extract_headlines(pages, **selectors)
            .select("page_id", "headline", T.headline_topic("headline").alias("search")))


def extract_topics(pages: DataFrame, site: str = DEFAULT_SITE, **selectors) -> DataFrame:
    """``(page_id, fetched_at, stamp, search)`` for the site's pages.

    ``stamp`` names the snapshot the topic belongs to: the fetch time in UTC as
    ``yyyyMMddHHmmss``. A page without a headline yields topic ''.
    """
    kept = filter_pages(pages, site).select("page_id", "fetched_at", "html")
    topic = T.headline_topic(lead_headline(F.col("html"), **selectors))
    return kept.select("page_id", "fetched_at", T.format_stamp("fetched_at").alias("stamp"), topic.alias("search"))


def parse_snapshot_lines(lines: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Topic rows ``(file_name, stamp, line_no, search)`` of snapshot file lines.

    A file counts when its name carries a stamp (see ``snapshot_stamp``). Each
    non-NULL line must be a JSON object, of whose repeated keys the last counts; ``search`` is its 'search' value when
    that is a string (escapes decoded, case and spaces kept), else ''.
    """
    # In brackets, a line with anything after its object does not parse.
    parsed = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), "array<struct<search: variant>>")
    objects = (lines.select("file_name", T.snapshot_stamp("file_name", prefix).alias("stamp"), "line_no", parsed.alias("found"))
               .where(F.col("stamp").isNotNull() & (F.size("found") == 1) & F.col("found")[0].isNotNull()))
    value = F.col("found")[0]["search"]
    search = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string")).otherwise(F.lit(""))
    return objects.select("file_name", "stamp", "line_no", search.alias("search"))


def has_text(search) -> F.Column:
    """True when a topic holds a character that is not Unicode white space."""
    return F.coalesce(F.col(search).rlike(r"(?U)\S"), F.lit(False))


def valid_topics(topics: DataFrame) -> DataFrame:
    """Topic rows whose ``search`` holds a non-white-space character."""
    return topics.where(has_text("search"))


def latest_topics(topics: DataFrame) -> DataFrame:
    """``(stamp, search)``: the distinct valid topics of the newest snapshot.

    The newest stamp is taken over all rows, blank or not, so a blank newest
    snapshot gives no rows rather than reviving an older one.
    """
    newest = topics.select(F.max("stamp")).scalar()
    return (topics.where(F.col("stamp") == newest).transform(valid_topics)
            .select("stamp", "search").distinct())


def snapshot_stamps(lines: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """``(file_name, stamp, valid, n_lines)`` per distinct snapshot file name."""
    return (lines.groupBy("file_name").agg(F.count("line").alias("n_lines"))
            .select("file_name", T.snapshot_stamp("file_name", prefix).alias("stamp"),
                    T.snapshot_stamp("file_name", prefix).isNotNull().alias("valid"), "n_lines"))


def topic_frequency(topics: DataFrame) -> DataFrame:
    """``(search, n_snapshots, first_stamp, last_stamp)`` over valid topics."""
    per_stamp = valid_topics(topics).select("search", "stamp").distinct()
    return per_stamp.groupBy("search").agg(F.count(F.lit(1)).alias("n_snapshots"),
                                           F.min("stamp").alias("first_stamp"),
                                           F.max("stamp").alias("last_stamp"))


def topic_changes(topics: DataFrame, day_digits: int = 6) -> DataFrame:
    """``(stamp, topics, changed)``: each snapshot's sorted distinct valid topics and
    whether they differ from the previous snapshot's.

    The previous snapshot is found without a global sort: snapshots are
    grouped by day (the stamp without its last ``day_digits`` digits), ``lag``
    runs within each day, and the first snapshot of a day looks up the last
    snapshot of the latest earlier day from a per-day table that holds one
    row per day.
    """
    sets = (valid_topics(topics).groupBy("stamp")
            .agg(F.array_sort(F.collect_set("search")).alias("topics"))
            .withColumn("_day", F.floor(F.col("stamp") / F.lit(10 ** day_digits))))
    in_day = Window.partitionBy("_day").orderBy("stamp")
    with_prev = sets.withColumn("_prev", F.lag("topics").over(in_day)).withColumn("_first", F.row_number().over(in_day) == 1)
    last_of_day = (sets.groupBy("_day").agg(F.max_by("topics", "stamp").alias("_last_topics"))
                   .withColumn("_next_day_prev", F.lag("_last_topics").over(Window.orderBy("_day"))))
    firsts = with_prev.where("_first").join(last_of_day.select("_day", "_next_day_prev"), "_day")
    firsts = firsts.select("stamp", "topics", F.col("_next_day_prev").alias("_prev"))
    rest = with_prev.where(~F.col("_first")).select("stamp", "topics", "_prev")
    both = firsts.unionByName(rest)
    return both.select("stamp", "topics",
                       (F.col("_prev").isNull() | (F.col("topics") != F.col("_prev"))).alias("changed"))
