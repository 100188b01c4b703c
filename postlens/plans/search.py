"""Search, paging and end-to-end topic jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import tables as tb
from postlens.operators import search as O
from postlens.operators import store as S
from postlens.operators.joins import with_known_size
from postlens.operators.topics import latest_topics
from postlens.plans import topics as topic_plans
from postlens.plans.cleaning import word_lists
from postlens.plans.landing import run_stamp
from postlens.plans.topics import WHITESPACE_CLASS_SQL
from postlens.session import has_files, scratch_path
from postlens.sources import pages as P
from postlens.sources import search_index
from postlens.sources import store as V


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.POSTS)


def english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.filter_language(posts(spark, data_dir))


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, lang)`` of the English posts."""
    return O.filter_language(posts(spark, data_dir).select("id", "lang"))


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(search, id)``: posts of any language mentioning a snapshot topic."""
    topics = topic_plans.distinct_valid_topics(spark, data_dir)
    return O.match_topics(posts(spark, data_dir).select("id", "full_text"), topics)


def build_search_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """``(term, id, day, lang)``: the saved index of the posts that mention each word, extended by the folder's posts.

    A run every minute then searches its own topics' terms and the newest days (``sources.search_index``).
    """
    root = root or scratch_path(spark, "search-index")
    search_index.extend_index(posts(spark, data_dir).select("id", "full_text", "lang"), root)
    return search_index.read_index(spark, root).select("term", "id", "day", "lang")


def english_matches(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    topics = topic_plans.distinct_valid_topics(spark, data_dir)
    return O.match_topics(english_posts(spark, data_dir).select("id", "full_text", *carry), topics, carry)


def recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(search, id, rank)``: each topic's 100 newest English matches."""
    return O.newest_matches(english_matches(spark, data_dir)).withColumn("rank", F.col("rank").cast("int"))


def paginate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(search, id, page, seq)``: all English matches in pages of 100, newest first."""
    return O.paginate(english_matches(spark, data_dir)).select("search", "id", "page", "seq")


def page_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(search, page, n_posts, last_id, newest_id)`` of every result page."""
    return O.page_cursors(O.paginate(english_matches(spark, data_dir)))


def posts_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(search, id)``: English matches newer than the topic's saved cursor."""
    cursors = tb.read_table(spark, data_dir, tb.TOPIC_CURSORS).select("search", "newest_id")
    return O.posts_since(english_matches(spark, data_dir), cursors).select("search", "id")


def fetch_loop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(search, page, seq, id)``: pages a re-requesting loop lands for the newest topics."""
    topics = latest_topics(topic_plans.topic_rows(spark, data_dir)).select("search")
    matches = O.match_topics(english_posts(spark, data_dir).select("id", "full_text"), topics)
    return O.fetch_loop_pages(matches)


def topic_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(search, n_matches, n_english, newest_id, oldest_id)`` per valid topic."""
    topics = topic_plans.distinct_valid_topics(spark, data_dir)
    return O.topic_post_counts(topics, posts(spark, data_dir).select("id", "full_text", "lang"))


def download_topic_posts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """``(search, page, seq, id, created_at, full_text)``: what one download run lands.

    Topics are the newest snapshot's; each topic's English matches newer than
    its saved cursor are paged by 100, newest first. The pages land as files
    under ``root/pages``, and the topics' new cursors are saved in
    ``root/cursors``, from where a restarted run resumes.
    """
    root, stamp = root or scratch_path(spark, "download"), run_stamp()
    topics = latest_topics(topic_plans.topic_rows(spark, data_dir)).select("search")
    cursors = tb.read_table(spark, data_dir, tb.TOPIC_CURSORS).select("search", "newest_id")
    if has_files(spark, f"{root}/cursors"):
        cursors = cursors.unionByName(spark.read.parquet(f"{root}/cursors").select("search", "newest_id"))
    user = F.struct(F.col("user_id").alias("id"), F.lit(None).cast("string").alias("screen_name")).alias("user")
    found = with_known_size(O.new_pages(posts(spark, data_dir).select("id", "id_str", "created_at", "full_text", "lang", user),
                                        topics, cursors))
    P.write_post_pages(found.withColumn("file_name", F.lit(f"tweets_{stamp}.json")), f"{root}/pages", stamp)
    found.groupBy("search").agg(F.max("id").alias("newest_id")).write.mode("append").parquet(f"{root}/cursors")
    return found.select("search", "page", "seq", "id", "created_at", "full_text")


def topic_sentiment(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """``(search, _id, full_text, target)``: news pages to topics to each topic's
    100 newest English posts, cleaned and labelled, and upserted into the store.

    Posts kept for several topics are cleaned and labelled once, then joined
    back to their topics.
    """
    topics = topic_plans.topics_from_pages(spark, data_dir)
    english = english_posts(spark, data_dir)
    kept = with_known_size(O.newest_matches(O.match_topics(english.select("id", "full_text"), topics)).select("search", "id"))
    raw = english.select("id", "created_at", "full_text").join(kept.select("id").distinct(), "id", "left_semi")
    labelled = with_known_size(S.clean_and_label(raw, *word_lists(spark, data_dir)))
    V.upsert_into_store(spark, store_root or scratch_path(spark, "labelled-store"), labelled)
    return (kept.join(labelled, kept["id"] == labelled["_id"])
            .select("search", "_id", "full_text", "target"))


# --- DuckDB statements -------------------------------------------------------

_TERMS_SQL = (f"list_distinct(list_filter(regexp_split_to_array(regexp_replace(lower(full_text), "
              f"'[^a-z0-9{WHITESPACE_CLASS_SQL}]', '', 'g'), '[{WHITESPACE_CLASS_SQL}]+'), lambda x: x <> ''))")

_TOPICS_SQL = f"SELECT DISTINCT search FROM ({topic_plans.VALID_TOPICS_SQL})"


def _matches_sql(where: str = "TRUE", topics: str = _TOPICS_SQL) -> str:
    return f"""
SELECT t.search, p.id, p.lang FROM
  (SELECT id, lang, unnest({_TERMS_SQL}) AS term FROM posts WHERE full_text IS NOT NULL AND {where}) p
  JOIN ({topics}) t ON p.term = t.search
"""


FILTER_LANGUAGE_SQL = "SELECT id, lang FROM posts WHERE lang = 'en'"

SEARCH_POSTS_SQL = f"SELECT search, id FROM ({_matches_sql()})"

_EN_MATCHES_SQL = _matches_sql("lang = 'en'")

RECENT_POSTS_SQL = f"""
SELECT search, id, CAST(rank AS INTEGER) AS rank FROM
  (SELECT search, id, row_number() OVER (PARTITION BY search ORDER BY id DESC) AS rank FROM ({_EN_MATCHES_SQL}))
WHERE rank <= 100
"""

_PAGED_SQL = f"""
SELECT search, id, CAST((r // 100) AS INTEGER) AS page, CAST(r % 100 AS INTEGER) AS seq FROM
  (SELECT search, id, row_number() OVER (PARTITION BY search ORDER BY id DESC) - 1 AS r FROM ({_EN_MATCHES_SQL}))
"""

PAGINATE_POSTS_SQL = _PAGED_SQL

PAGE_CURSOR_SQL = f"""
SELECT search, page, count(*) AS n_posts, min(id) AS last_id, max(id) AS newest_id
FROM ({_PAGED_SQL}) GROUP BY search, page
"""

POSTS_SINCE_SQL = f"""
SELECT m.search, m.id FROM ({_EN_MATCHES_SQL}) m
LEFT JOIN (SELECT search, max(newest_id) AS cursor FROM topic_cursors WHERE newest_id IS NOT NULL GROUP BY search) c
  ON m.search = c.search
WHERE c.cursor IS NULL OR m.id > c.cursor
"""

FETCH_LOOP_PAGES_SQL = f"""
SELECT search, CAST(unnest(range(0, k - r)) AS INTEGER) AS page, CAST(r AS INTEGER) AS seq, id FROM
  (SELECT search, id, r, count(*) OVER (PARTITION BY search) AS k FROM
    (SELECT search, id, row_number() OVER (PARTITION BY search ORDER BY id DESC) - 1 AS r
     FROM ({_matches_sql("lang = 'en'", f"SELECT DISTINCT search FROM ({topic_plans.LATEST_TOPICS_SQL})")}))
   WHERE r < 100)
"""

TOPIC_POST_COUNTS_SQL = f"""
SELECT t.search, count(m.id) AS n_matches, count(m.id) FILTER (WHERE m.lang = 'en') AS n_english,
       max(m.id) AS newest_id, min(m.id) AS oldest_id
FROM ({_TOPICS_SQL}) t LEFT JOIN ({_matches_sql()}) m ON t.search = m.search
GROUP BY t.search
"""

DOWNLOAD_TOPIC_POSTS_SQL = f"""
SELECT search, CAST(r // 100 AS INTEGER) AS page, CAST(r % 100 AS INTEGER) AS seq, id, created_at, full_text FROM
  (SELECT m.search, m.id, p.created_at, p.full_text,
          row_number() OVER (PARTITION BY m.search ORDER BY m.id DESC) - 1 AS r
   FROM ({_matches_sql("lang = 'en'", f"SELECT DISTINCT search FROM ({topic_plans.LATEST_TOPICS_SQL})")}) m
   JOIN posts p ON p.id = m.id
   LEFT JOIN (SELECT search, max(newest_id) AS cursor FROM topic_cursors WHERE newest_id IS NOT NULL
              GROUP BY search) c ON m.search = c.search
   WHERE c.cursor IS NULL OR m.id > c.cursor)
"""
