"""Cleaning raw posts into one lower-case, symbol-free text per post.

Raw posts are rows of ``(id, created_at, full_text)`` as read from landed page
files. Cleaning:

1. drops NULL text and retweets (text starting with 'RT', case-sensitive);
2. splits the text on single spaces, keeping empty tokens;
3. removes hashtag, mention and link tokens (tested on the raw token);
4. drops a post with no surviving token (one empty token is enough to keep it);
5. joins the survivors with single spaces;
6. merges the copies of one ``(id, timestamp)`` to the smallest text;
7. decodes HTML character references once, deletes every character outside
   A-Z, a-z, 0-9 and space, and lower-cases.

Steps 1-5 filter inside the token array instead of exploding and regrouping,
so the only shuffle is the merge of copies in step 6, which Spark
pre-aggregates on the map side. Decoding (the one Python step) runs before
that merge, on the map side and only for texts that contain '&'; the decoded
text travels with its raw text through ``min``, so the smallest raw copy still
decides. Keeping Python ahead of the shuffle also keeps the merged rows
hash-partitioned by ``(id, timestamp)`` for the scoring that follows, which
then needs no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.functions.html import unescape_html



def drop_retweets(posts: DataFrame, prefix: str = T.RETWEET_PREFIX) -> DataFrame:
    """Keep posts whose text is not NULL and does not start with ``prefix``."""
    return posts.where(F.col("full_text").isNotNull() & ~T.is_retweet("full_text", prefix))


def split_tokens(posts: DataFrame) -> DataFrame:
    """One row per space-separated token: ``(id, pos, token)``."""
    return (posts.where(F.col("full_text").isNotNull())
            .select("id", F.posexplode(T.space_tokens("full_text")).alias("pos", "token")))


def _token_lists(posts: DataFrame, prefixes: tuple[str, ...]) -> DataFrame:
    return (posts.where(F.col("full_text").isNotNull())
            .select("id", T.without_prefixes(T.space_tokens("full_text"), prefixes).alias("tokens")))


def drop_hashtags(posts: DataFrame) -> DataFrame:
    """``(id, tokens)`` without tokens starting with '#'."""
    return _token_lists(posts, (T.HASHTAG_PREFIX,))


def drop_mentions(posts: DataFrame) -> DataFrame:
    """``(id, tokens)`` without tokens starting with '@'."""
    return _token_lists(posts, (T.MENTION_PREFIX,))


def drop_urls(posts: DataFrame) -> DataFrame:
    """``(id, tokens)`` without tokens starting with 'http:' or 'https:'."""
    return _token_lists(posts, T.LINK_PREFIXES)


def joined_survivors(raw: DataFrame) -> DataFrame:
    """Steps 1-5 for every raw row: ``(id, timestamp, joined)``, one row per
    surviving raw row (copies not yet merged)."""
    survivors = T.cleaning_survivors(T.space_tokens("full_text"))
    return (raw.where(F.col("id").isNotNull())
            .transform(drop_retweets)
            .select("id", T.parse_created_at("created_at").alias("timestamp"),
                    survivors.alias("tokens"))
            .where(F.size("tokens") > 0)
            .select("id", "timestamp", F.array_join("tokens", " ").alias("joined")))


def reassemble_text(raw: DataFrame) -> DataFrame:
    """``(id, timestamp, full_text, n_copies)``: one row per ``(id, timestamp)``.

    The group's text is its smallest joined text by code point (Spark compares
    strings by UTF-8 bytes, which orders them by code point). Copies are never
    gathered into one list, so a post landed a great many times costs no more
    than a partial ``min`` per task.
    """
    return (joined_survivors(raw).groupBy("id", "timestamp")
            .agg(F.min("joined").alias("full_text"), F.count(F.lit(1)).alias("n_copies")))


def normalise_text(text):
    """Step 7 on a column: decode references once, strip symbols, lower-case."""
    return T.lowercase(T.strip_symbols(unescape_html(text)))


def decoded_or_null(text):
    """The decoded text when decoding changes it (the text has a '&'), else NULL."""
    return F.when(F.instr(text, "&") > 0, unescape_html(text))


def clean_text(raw: DataFrame) -> DataFrame:
    """``(_id, timestamp, full_text)``: the cleaned text of each ``(id, timestamp)``."""
    rows = joined_survivors(raw).withColumn("decoded", decoded_or_null(F.col("joined")))
    merged = rows.groupBy("id", "timestamp").agg(F.min(F.struct("joined", "decoded")).alias("m"))
    text = F.coalesce(F.col("m.decoded"), F.col("m.joined"))
    return merged.select(F.col("id").alias("_id"), "timestamp",
                         T.lowercase(T.strip_symbols(text)).alias("full_text"))


def project_document(cleaned: DataFrame) -> DataFrame:
    """Store documents ``(_id, full_text)``; the parsed time is dropped, so an id
    with two parsed times gives two documents."""
    return cleaned.select("_id", "full_text")
