"""Headline-topic and snapshot jobs over a data folder.

``news_pages`` holds crawled pages; ``topic_snapshots`` holds the lines of the
snapshot files the headline job wrote, as ``(file_name, line_no, line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens import tables as tb
from postlens.operators import topics as O
from postlens.operators.joins import with_known_size
from postlens.session import scratch_path
from postlens.sources import snapshots as snap


def news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.NEWS_PAGES)


def snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.TOPIC_SNAPSHOTS).select("file_name", "line_no", "line")


def topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed topic rows ``(file_name, stamp, line_no, search)`` of all snapshots."""
    return O.parse_snapshot_lines(snapshot_lines(spark, data_dir))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, url, fetched_at)`` of the configured site's pages."""
    return O.filter_pages(news_pages(spark, data_dir).select("page_id", "url", "fetched_at"))


FILTER_PAGES_SQL = f"""
SELECT page_id, url, fetched_at FROM news_pages WHERE contains(url, '{O.DEFAULT_SITE}')
"""


def extract_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, headline)`` of every crawled page."""
    return O.extract_headlines(news_pages(spark, data_dir).select("page_id", "html"))


def headline_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, headline, search)`` of every crawled page."""
    return O.headline_topics(news_pages(spark, data_dir).select("page_id", "html"))


def extract_topics(spark: SparkSession, data_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """``(page_id, fetched_at, stamp, search)`` of the configured site's pages, written as
    topic snapshots under ``snapshot_root`` (a new folder by default)."""
    topics = with_known_size(O.extract_topics(news_pages(spark, data_dir)))
    snap.write_topics(topics, snapshot_root or scratch_path(spark, "topic-snapshots"))
    return topics


def write_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracted topics as JSON Lines snapshots under a fresh folder of
    the checkpoint root and read them back: ``(stamp, search)``."""
    root = scratch_path(spark, "topic-snapshots")
    snap.write_topics(O.extract_topics(news_pages(spark, data_dir)), root)
    return snap.read_topics(spark, root)


_STAMP_SQL = ("CASE WHEN contains(file_name, 'genericspider_') "
              "AND regexp_full_match(replace(file_name, 'genericspider_', ''), '[0-9]+') "
              "THEN TRY_CAST(replace(file_name, 'genericspider_', '') AS BIGINT) END")

READ_TOPICS_SQL = f"""
SELECT file_name, stamp, line_no,
       CASE WHEN json_type(line, '$.search') = 'VARCHAR' THEN line->>'$.search' ELSE '' END AS search
FROM (SELECT file_name, line_no, line, {_STAMP_SQL} AS stamp FROM topic_snapshots)
WHERE stamp IS NOT NULL AND line IS NOT NULL AND json_valid(line) AND json_type(line) = 'OBJECT'
"""

# Unicode white space, as Java's (?U)\\s defines it.
WHITESPACE_CLASS_SQL = r"\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_VALID_SQL = f"regexp_matches(search, '[^{WHITESPACE_CLASS_SQL}]')"

VALID_TOPICS_SQL = f"SELECT file_name, stamp, line_no, search FROM ({READ_TOPICS_SQL}) WHERE {_VALID_SQL}"

LATEST_TOPICS_SQL = f"""
SELECT DISTINCT stamp, search FROM ({READ_TOPICS_SQL})
WHERE stamp = (SELECT max(stamp) FROM ({READ_TOPICS_SQL})) AND {_VALID_SQL}
"""

SNAPSHOT_STAMPS_SQL = f"""
SELECT file_name, {_STAMP_SQL} AS stamp, ({_STAMP_SQL}) IS NOT NULL AS valid, count(line) AS n_lines
FROM topic_snapshots GROUP BY file_name
"""

TOPIC_FREQUENCY_SQL = f"""
SELECT search, count(DISTINCT stamp) AS n_snapshots, min(stamp) AS first_stamp, max(stamp) AS last_stamp
FROM ({VALID_TOPICS_SQL}) GROUP BY search
"""

TOPIC_CHANGES_SQL = f"""
SELECT stamp, topics, (prev IS NULL OR topics <> prev) AS changed
FROM (SELECT stamp, topics, lag(topics) OVER (ORDER BY stamp) AS prev
      FROM (SELECT stamp, list_sort(list(DISTINCT search)) AS topics FROM ({VALID_TOPICS_SQL}) GROUP BY stamp))
"""


def read_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, stamp, line_no, search)`` of every counted snapshot line."""
    return topic_rows(spark, data_dir)


def valid_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.valid_topics(topic_rows(spark, data_dir))


def latest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(stamp, search)``: the valid topics of the newest snapshot."""
    return O.latest_topics(topic_rows(spark, data_dir))


def snapshot_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.snapshot_stamps(snapshot_lines(spark, data_dir))


def topic_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.topic_frequency(topic_rows(spark, data_dir))


def topic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.topic_changes(topic_rows(spark, data_dir))


def distinct_valid_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``search``: the distinct valid topics over all snapshots."""
    return O.valid_topics(topic_rows(spark, data_dir)).select("search").distinct()


def topics_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``search``: the distinct non-blank topics of the site's current pages."""
    topics = O.extract_topics(news_pages(spark, data_dir)).select("search")
    return topics.where(O.has_text("search")).distinct()
