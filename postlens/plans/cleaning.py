"""Cleaning, scoring and labelling jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the tables it needs from the folder
and returns a DataFrame. The ``*_SQL`` constants state the same result in
DuckDB's dialect over the same tables (registered as views under their
names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import tables as tb
from postlens.functions import text as T
from postlens.functions.html import unescape_html
from postlens.operators import cleaning as C
from postlens.operators import store as S
from postlens.operators.joins import with_known_size
from postlens.operators.sentiment import label_of, score_texts
from postlens.session import scratch_path
from postlens.sources import store as V


def raw_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw posts with the three fields cleaning uses."""
    return tb.read_table(spark, data_dir, tb.LANDED_POSTS).select("id", "created_at", "full_text")


def word_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (tb.read_table(spark, data_dir, tb.LEXICON).select("token", "valence"),
            tb.read_table(spark, data_dir, tb.MODIFIERS).select("token", "kind", "weight"))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.POSTS)


# --- single cleaning steps over the post corpus -----------------------------

def drop_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that are not retweets and have text: ``(id, full_text)``."""
    return C.drop_retweets(posts(spark, data_dir).select("id", "full_text"))


DROP_RETWEETS_SQL = """
SELECT id, full_text FROM posts
WHERE full_text IS NOT NULL AND NOT starts_with(full_text, 'RT')
"""


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token: ``(id, pos, token)``."""
    return C.split_tokens(posts(spark, data_dir).select("id", "full_text"))


SPLIT_TOKENS_SQL = """
SELECT id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT id, string_split(full_text, ' ') AS toks FROM posts WHERE full_text IS NOT NULL)
"""


def drop_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_hashtags(posts(spark, data_dir).select("id", "full_text"))


def drop_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_mentions(posts(spark, data_dir).select("id", "full_text"))


def drop_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_urls(posts(spark, data_dir).select("id", "full_text"))


def _token_filter_sql(condition: str) -> str:
    return f"""
SELECT id, list_filter(string_split(full_text, ' '), lambda t: NOT ({condition})) AS tokens
FROM posts WHERE full_text IS NOT NULL
"""


DROP_HASHTAGS_SQL = _token_filter_sql("starts_with(t, '#')")
DROP_MENTIONS_SQL = _token_filter_sql("starts_with(t, '@')")
DROP_URLS_SQL = _token_filter_sql("starts_with(t, 'http:') OR starts_with(t, 'https:')")


def unescape_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, text)``: post text with HTML character references decoded once."""
    return posts(spark, data_dir).select("id", unescape_html(F.col("full_text")).alias("text"))


# The corpus holds only these five character references; decoding '&amp;' last keeps the
# decoding single ('&amp;lt;' gives '&lt;').
_UNESCAPE_SQL = ("replace(replace(replace(replace(replace({c}, '&quot;', '\"'), '&#39;', ''''), "
                 "'&lt;', '<'), '&gt;', '>'), '&amp;', '&')")

UNESCAPE_HTML_SQL = f"SELECT id, {_UNESCAPE_SQL.format(c='full_text')} AS text FROM posts"


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, text)``: post text without characters outside A-Z, a-z, 0-9, space."""
    return posts(spark, data_dir).select("id", T.strip_symbols("full_text").alias("text"))


STRIP_SYMBOLS_SQL = "SELECT id, regexp_replace(full_text, '[^A-Za-z0-9 ]', '', 'g') AS text FROM posts"


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, text)``: post text lower-cased."""
    return posts(spark, data_dir).select("id", T.lowercase("full_text").alias("text"))


LOWERCASE_TEXT_SQL = "SELECT id, lower(full_text) AS text FROM posts"


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, created_at, created_ts)``: parsed creation time, NULL if unparsable."""
    return posts(spark, data_dir).select("id", "created_at", T.parse_created_at("created_at").alias("created_ts"))


_PARSE_CREATED_SQL = "CAST(try_strptime(substr({c}, 5, 28), '%b %d %H:%M:%S %z %Y') AS TIMESTAMP)"

PARSE_CREATED_AT_SQL = f"""
SELECT id, created_at, {_PARSE_CREATED_SQL.format(c='created_at')} AS created_ts FROM posts
"""


# --- cleaning of landed posts ----------------------------------------------

def reassemble_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, timestamp, full_text, n_copies)`` over landed posts."""
    return C.reassemble_text(raw_landed(spark, data_dir))


_SURVIVORS_SQL = f"""
SELECT id, {_PARSE_CREATED_SQL.format(c='created_at')} AS ts,
       list_filter(string_split(full_text, ' '), lambda t: NOT (starts_with(t, '#') OR starts_with(t, '@')
                   OR starts_with(t, 'http:') OR starts_with(t, 'https:'))) AS toks
FROM landed_posts
WHERE id IS NOT NULL AND full_text IS NOT NULL AND NOT starts_with(full_text, 'RT')
"""

REASSEMBLE_TEXT_SQL = f"""
SELECT id, ts AS "timestamp", min(array_to_string(toks, ' ')) AS full_text, count(*) AS n_copies
FROM ({_SURVIVORS_SQL}) WHERE len(toks) > 0 GROUP BY id, ts
"""

CLEAN_TEXT_SQL = f"""
SELECT id AS _id, "timestamp",
       lower(regexp_replace({_UNESCAPE_SQL.format(c='full_text')}, '[^A-Za-z0-9 ]', '', 'g')) AS full_text
FROM ({REASSEMBLE_TEXT_SQL})
"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_id, timestamp, full_text)``: cleaned text per landed post and time."""
    return C.clean_text(raw_landed(spark, data_dir))


def project_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_id, full_text)`` store documents of the cleaned landed posts."""
    return C.project_document(C.clean_text(raw_landed(spark, data_dir)))


PROJECT_DOCUMENT_SQL = f"SELECT _id, full_text FROM ({CLEAN_TEXT_SQL})"


def clean_and_label(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """``(_id, full_text, target)``: one cleaned, labelled row per landed post id, upserted into
    the labelled store at ``store_root`` (a new one by default)."""
    lexicon, modifiers = word_lists(spark, data_dir)
    rows = with_known_size(S.clean_and_label(raw_landed(spark, data_dir), lexicon, modifiers))
    V.upsert_into_store(spark, store_root or scratch_path(spark, "labelled-store"), rows)
    return rows


def refresh_labelled_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The labelled store after upserting this run's labelled landed posts, written as a new version.

    A store without a version starts as the folder's labelled posts.
    """
    lexicon, modifiers = word_lists(spark, data_dir)
    store_root = store_root or scratch_path(spark, "labelled-store")
    new_rows = with_known_size(S.clean_and_label(raw_landed(spark, data_dir), lexicon, modifiers))
    V.upsert_into_store(spark, store_root, new_rows,
                        initial=tb.read_table(spark, data_dir, tb.LABELLED_POSTS).select(*S.STORE_COLUMNS))
    return V.read_store(spark, store_root)


# --- scoring of stored text --------------------------------------------------

def stored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.LABELLED_POSTS).select("_id", "full_text")


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_id, pos, neg, neu, compound)`` for each stored post's text."""
    lexicon, modifiers = word_lists(spark, data_dir)
    return score_texts(stored_texts(spark, data_dir), lexicon, modifiers, ["_id"])


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_id, label)``: lexicon label of each stored post's text."""
    lexicon, modifiers = word_lists(spark, data_dir)
    scores = score_texts(stored_texts(spark, data_dir), lexicon, modifiers, ["_id"])
    return scores.select("_id", label_of(F.col("pos"), F.col("neg")).alias("label"))


def label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_rows, n_correct, accuracy)``: agreement of lexicon labels with stored targets."""
    lexicon, modifiers = word_lists(spark, data_dir)
    stored = (tb.read_table(spark, data_dir, tb.LABELLED_POSTS)
              .where(F.col("full_text").isNotNull() & F.col("target").isNotNull()))
    # Keying the scores by (_id, target) carries the target through without a join.
    judged = score_texts(stored.select("_id", "target", "full_text"), lexicon, modifiers, ["_id", "target"])
    correct = F.sum(F.when(label_of(F.col("pos"), F.col("neg")) == F.col("target"), 1).otherwise(0))
    return (judged.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(correct, F.lit(0)).cast("bigint").alias("n_correct"))
            .select("n_rows", "n_correct",
                    F.try_divide(F.col("n_correct"), F.col("n_rows")).cast("double").alias("accuracy")))
