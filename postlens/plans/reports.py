"""Corpus-analytics and approximate-analytics jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import tables as tb
from postlens.operators import approx as A
from postlens.operators import reports as R
from postlens.operators import store as S
from postlens.operators.cleaning import clean_text as clean
from postlens.operators.joins import with_known_size
from postlens.operators.sentiment import phrase_label_changes as changes_by_phrases
from postlens.plans.cleaning import CLEAN_TEXT_SQL, raw_landed, word_lists
from postlens.plans import search as search_plans
from postlens.plans import topics as topic_plans
from postlens.plans.topics import WHITESPACE_CLASS_SQL


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.POSTS)


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.LANDED_POSTS)


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hashtag_counts(posts(spark, data_dir).select("id", "full_text"))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mention_counts(posts(spark, data_dir).select("id", "full_text"))


def link_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.link_domains(posts(spark, data_dir).select("id", "full_text"))


def retweet_share_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.retweet_share_by_topic(landed(spark, data_dir).select("search", "id", "full_text"))


def refetch_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.refetch_overhead(landed(spark, data_dir).select("search", "file_name", "id"))


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.landing_lag(landed(spark, data_dir).select("id", "created_at", "file_name"))


def landing_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.landing_stamps(landed(spark, data_dir).select("file_name", "id", "search"))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.author_activity(posts(spark, data_dir).select("user_id", "full_text", "created_at", "lang"))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_texts(posts(spark, data_dir).select("id", "full_text", "user_id"))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon, modifiers = word_lists(spark, data_dir)
    return S.clean_and_label(raw_landed(spark, data_dir), lexicon, modifiers)


def _labelled_times(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon, modifiers = word_lists(spark, data_dir)
    return S.label_cleaned(clean(raw_landed(spark, data_dir)), lexicon, modifiers)


def sentiment_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_by_topic(_labels(spark, data_dir).select("_id", "target"),
                                landed(spark, data_dir).select("search", "id"))


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_by_day(_labelled_times(spark, data_dir))


def sentiment_by_topic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_by_topic_day(_labelled_times(spark, data_dir), landed(spark, data_dir).select("search", "id"))


def sentiment_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_by_author(_labels(spark, data_dir).select("_id", "target"),
                                 landed(spark, data_dir).select("id", "user"))


def store_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = tb.read_table(spark, data_dir, tb.LABELLED_POSTS).select(*S.STORE_COLUMNS)
    return R.store_label_changes(_labels(spark, data_dir), stored)


def out_of_lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon, modifiers = word_lists(spark, data_dir)
    return R.out_of_lexicon_terms(clean(raw_landed(spark, data_dir)), lexicon, modifiers)


def topic_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily positive share per topic and its change from the topic's previous day."""
    return R.topic_sentiment_trend(sentiment_by_topic_day(spark, data_dir))


def author_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct topics and posts per author of landed posts."""
    return R.author_topic_reach(landed(spark, data_dir).select("user", "search", "id"))


def lexicon_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned words per day that the lexicon or modifiers know."""
    lexicon, modifiers = word_lists(spark, data_dir)
    return R.lexicon_coverage_by_day(clean(raw_landed(spark, data_dir)), lexicon, modifiers)


def store_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored texts against a fresh cleaning of their landed copies, by age of the id in days."""
    fresh = clean(raw_landed(spark, data_dir)).groupBy("_id").agg(F.min("full_text").alias("full_text"))  # as the store keeps it
    return R.store_staleness(tb.read_table(spark, data_dir, tb.LABELLED_POSTS), landed(spark, data_dir).select("id"), fresh)


def phrase_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_id, full_text, target, phrase_target)``: landed posts that scoring phrases such as 'never so good' as a whole
    would label otherwise, to look at before that is switched on."""
    lexicon, modifiers = word_lists(spark, data_dir)
    labelled = with_known_size(S.clean_and_label(raw_landed(spark, data_dir), lexicon, modifiers))
    return changes_by_phrases(labelled, lexicon, modifiers)


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of topics of one snapshot that match the same English posts."""
    return R.topic_overlap(topic_plans.valid_topics(spark, data_dir), search_plans.english_matches(spark, data_dir))


def approx_distinct_authors_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_authors_by_topic(landed(spark, data_dir).select("search", "user"))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_hashtags(hashtag_counts(spark, data_dir))


def approx_landing_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.lag_quantiles(landing_lag(spark, data_dir))


def approx_distinct_terms_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_terms_by_day(clean(raw_landed(spark, data_dir)))


# --- DuckDB statements -------------------------------------------------------

def _words_sql(table: str, marker: str) -> str:
    return f"""
SELECT id, unnest(list_filter(regexp_split_to_array(full_text, '[{WHITESPACE_CLASS_SQL}]+'), lambda x: x <> '')) AS w
FROM {table} WHERE full_text IS NOT NULL AND contains(full_text, '{marker}')
"""


def counts_sql(value: str, name: str, marker: str, uses: str = "n_uses", table: str = "posts") -> str:
    return f"""
SELECT {name}, count(*) AS {uses}, count(DISTINCT id) AS n_posts FROM
  (SELECT id, {value} AS {name} FROM ({_words_sql(table, marker)}))
WHERE {name} IS NOT NULL AND {name} <> '' GROUP BY {name}
"""


# The tag of a word w, as hashtag_of computes it.
HASHTAG_OF_WORD_SQL = r"CASE WHEN starts_with(w, '#') THEN lower(regexp_extract(w, '^#([\p{L}\p{N}_]+)', 1)) END"
HASHTAG_COUNTS_SQL = counts_sql(HASHTAG_OF_WORD_SQL, "tag", "#")
MENTION_COUNTS_SQL = counts_sql(
    "CASE WHEN starts_with(w, '@') THEN lower(regexp_extract(w, '^@([A-Za-z0-9_]+)', 1)) END", "handle", "@")
LINK_DOMAINS_SQL = counts_sql(
    "CASE WHEN regexp_matches(lower(w), '^https?://') THEN lower(regexp_extract(w, '^(?i)https?://([^/?#]*)', 1)) END",
    "host", "//", "n_links")

RETWEET_SHARE_BY_TOPIC_SQL = """
SELECT search, count(*) AS n_posts, CAST(sum(rt) AS BIGINT) AS n_retweets, sum(rt) / count(*) AS retweet_share FROM
  (SELECT search, id, max(CASE WHEN starts_with(full_text, 'RT') THEN 1 ELSE 0 END) AS rt
   FROM landed_posts WHERE id IS NOT NULL AND full_text IS NOT NULL GROUP BY search, id)
GROUP BY search
"""

REFETCH_OVERHEAD_SQL = """
SELECT search, count(*) AS n_rows, count(DISTINCT file_name) AS n_files, count(DISTINCT id) AS n_posts,
       CASE WHEN count(DISTINCT id) > 0 THEN count(id) / count(DISTINCT id) END AS rows_per_post
FROM landed_posts GROUP BY search
"""

_LANDED_AT_SQL = (r"CASE WHEN regexp_full_match(file_name, 'tweets_[0-9]{14}\.json') "
                  "THEN try_strptime(substr(file_name, 8, 14), '%Y%m%d%H%M%S') END")
_CREATED_SQL = "CAST(try_strptime(substr(created_at, 5, 28), '%b %d %H:%M:%S %z %Y') AS TIMESTAMP)"

LANDING_LAG_SQL = f"""
SELECT id, created_ts, first_landed_at,
       CAST(epoch(first_landed_at) - epoch(created_ts) AS BIGINT) AS lag_seconds
FROM (SELECT id, min({_CREATED_SQL}) AS created_ts, min({_LANDED_AT_SQL}) AS first_landed_at
      FROM landed_posts WHERE id IS NOT NULL GROUP BY id)
"""

LANDING_STAMPS_SQL = f"""
SELECT file_name, {_LANDED_AT_SQL} AS landed_at, count(*) AS n_rows, count(DISTINCT id) AS n_posts,
       count(DISTINCT search) AS n_searches
FROM landed_posts GROUP BY file_name
"""

AUTHOR_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS n_posts, count(*) FILTER (WHERE starts_with(full_text, 'RT')) AS n_retweets,
       min({_CREATED_SQL}) AS first_ts, max({_CREATED_SQL}) AS last_ts, count(DISTINCT lang) AS n_langs
FROM posts GROUP BY user_id
"""

DUPLICATE_TEXTS_SQL = """
SELECT full_text, count(DISTINCT id) AS n_ids, min(id) AS min_id, max(id) AS max_id,
       count(DISTINCT user_id) AS n_authors
FROM posts WHERE full_text IS NOT NULL AND full_text <> '' GROUP BY full_text HAVING count(DISTINCT id) >= 2
"""

APPROX_DISTINCT_AUTHORS_BY_TOPIC_SQL = """
SELECT search, CAST(count(DISTINCT "user".id) AS DOUBLE) AS n_authors_est FROM landed_posts GROUP BY search
"""

AUTHOR_TOPIC_REACH_SQL = """
SELECT "user".id AS user_id, count(DISTINCT search) AS n_topics, count(DISTINCT id) AS n_posts
FROM landed_posts WHERE "user".id IS NOT NULL AND id IS NOT NULL GROUP BY "user".id
"""

LEXICON_COVERAGE_BY_DAY_SQL = f"""
SELECT day, count(*) AS n_words, count(k.token) AS n_known, count(k.token) / count(*) AS coverage FROM
  (SELECT CAST("timestamp" AS DATE) AS day, unnest(string_split(full_text, ' ')) AS w FROM ({CLEAN_TEXT_SQL})) c
  LEFT JOIN (SELECT token FROM lexicon UNION SELECT token FROM modifiers) k ON c.w = k.token
WHERE length(c.w) > 1 GROUP BY day
"""
