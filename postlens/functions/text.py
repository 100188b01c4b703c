"""Column -> Column text functions.

Everything here is a built-in Spark expression, so it runs inside the JVM
(whole-stage code generation where Spark supports it, higher-order functions
otherwise) and never leaves for Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of the tokens that cleaning removes: hashtags, mentions and links.
HASHTAG_PREFIX = "#"
MENTION_PREFIX = "@"
LINK_PREFIXES = ("http:", "https:")
RETWEET_PREFIX = "RT"

# Layout of a post's creation date after its weekday is cut off,
# e.g. "Jun 01 00:05:39 +0000 2026".
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"

# Java regular expressions: (?U) makes \s and \S follow Unicode white space,
# so a no-break space separates words.
UNICODE_WHITESPACE_RUN = r"(?U)\s+"
FIRST_WORD = r"(?U)^\s*(\S+)"

#: Where the time in post ids starts, in milliseconds since 1970.
ID_EPOCH_MILLIS = 1288834974657


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(text: Column | str) -> Column:
    """Split on the single character U+0020, keeping empty tokens.

    A text with k spaces gives k + 1 tokens; '' gives one empty token.
    """
    return F.split(col_of(text), " ", -1)


def without_prefixes(tokens: Column | str, prefixes: Iterable[str]) -> Column:
    """Keep the tokens that start with none of ``prefixes`` (case-sensitive)."""
    prefixes = tuple(prefixes)

    def keep(token: Column) -> Column:
        hit = F.lit(False)
        for prefix in prefixes:
            hit = hit | token.startswith(prefix)
        return ~hit

    return F.filter(col_of(tokens), keep)


def cleaning_survivors(tokens: Column | str) -> Column:
    """Tokens that survive cleaning: no hashtags, mentions or links."""
    return without_prefixes(tokens, (HASHTAG_PREFIX, MENTION_PREFIX) + LINK_PREFIXES)


def is_retweet(text: Column | str, prefix: str = RETWEET_PREFIX) -> Column:
    return col_of(text).startswith(prefix)


def strip_symbols(text: Column | str) -> Column:
    """Delete (not replace) every character outside A-Z, a-z, 0-9 and space."""
    # The named class holds the same characters as three ranges, but Java tests it in one step.
    return F.regexp_replace(col_of(text), r"[^\p{Alnum} ]+", "")


def lowercase(text: Column | str) -> Column:
    return F.lower(col_of(text))


def parse_created_at(created_at: Column | str) -> Column:
    """Timestamp of a raw creation date such as 'Mon Jun 01 00:05:39 +0000 2026'.

    Characters 5 to 32 are parsed, so the weekday is cut off and never checked;
    the numeric offset makes the instant independent of the session time zone.
    Anything that does not parse gives NULL instead of an error.
    """
    return F.try_to_timestamp(F.substring(col_of(created_at), 5, 28), F.lit(CREATED_AT_PATTERN))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, whatever the session time zone."""
    # Counted from the epoch: a local wall clock shows one hour twice when summer time ends.
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(ts).cast("timestamp")),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return utc_wall_clock(ts).cast("date")


def id_time(post_id: Column | str) -> Column:
    """The time at which a post was created, as its id tells: milliseconds since November 2010 before 22 other bits."""
    return F.timestamp_millis(F.shiftright(col_of(post_id), 22) + F.lit(ID_EPOCH_MILLIS))


def format_stamp(ts: Column | str) -> Column:
    """Name a batch by its UTC time to the second: 'yyyyMMddHHmmss'."""
    # date_format would pass through the session time zone, where an hour may be missing.
    return F.translate(F.substring(utc_wall_clock(ts).cast("string"), 1, 19), "- :", "")


def utc_timestamp_from_digits(digits: Column) -> Column:
    """Read 14 digits 'yyyyMMddHHmmss' as a UTC instant; invalid times give NULL."""
    def part(start: int, length: int) -> Column:
        return F.substring(digits, start, length).cast("int")

    # Second 60 would be read as the next minute.
    return F.when(part(13, 2) < 60, F.call_function(
        "try_make_timestamp", part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
        part(13, 2).cast("decimal(8,6)"), F.lit("UTC")))


def landing_time(file_name: Column | str) -> Column:
    """Landing time of a page file named 'tweets_<yyyyMMddHHmmss>.json', else NULL."""
    digits = F.regexp_extract(col_of(file_name), r"^tweets_([0-9]{14})\.json$", 1)
    return F.when(digits != "", utc_timestamp_from_digits(digits))


def snapshot_stamp(file_name: Column | str, prefix: str = "genericspider_") -> Column:
    """Stamp of a topic snapshot file name, NULL when the name carries none.

    The prefix may occur anywhere; what remains after deleting every occurrence
    must be one or more ASCII digits.
    """
    name = col_of(file_name)
    rest = F.replace(name, F.lit(prefix), F.lit(""))
    valid = name.contains(prefix) & rest.rlike("^[0-9]+$")
    return F.when(valid, rest.try_cast("bigint"))


def whitespace_words(text: Column | str) -> Column:
    """Words of a text split on any Unicode white space, without empty words."""
    return F.filter(F.split(col_of(text), UNICODE_WHITESPACE_RUN, -1), lambda w: w != "")


def first_word(text: Column | str) -> Column:
    """First word of a text after splitting on Unicode white space ('' if none)."""
    return F.regexp_extract(col_of(text), FIRST_WORD, 1)


def headline_topic(headline: Column | str) -> Column:
    """One-word topic of a headline: first word, lower-cased, then stripped.

    Lower-casing comes before stripping, so 'Été' gives 't'. A NULL headline or
    one without a word gives ''.
    """
    return F.coalesce(strip_symbols(lowercase(first_word(headline))), F.lit(""))


def search_terms(text: Column | str) -> Column:
    """The distinct search terms of a text.

    Each white-space-separated token is lower-cased and stripped of every
    character other than a-z and 0-9; empty terms are dropped. Deleting the
    characters of the whole lower-cased text (white space kept) and splitting
    afterwards gives the same terms with a single regular-expression pass.
    """
    kept = F.regexp_replace(F.lower(col_of(text)), r"(?U)[^a-z0-9\s]", "")
    return F.array_distinct(whitespace_words(kept))


def hashtag_of(word: Column | str) -> Column:
    """Tag of a word starting with '#': the run of letters, digits and '_' after it,
    lower-cased; NULL for other words or an empty run."""
    w = col_of(word)
    tag = F.lower(F.regexp_extract(w, r"^#([\p{L}\p{N}_]+)", 1))
    return F.when(w.startswith("#") & (tag != ""), tag)


def mention_of(word: Column | str) -> Column:
    """Handle of a word starting with '@': the run of ASCII letters, digits and
    '_' after it, lower-cased; NULL otherwise."""
    w = col_of(word)
    handle = F.lower(F.regexp_extract(w, r"^@([A-Za-z0-9_]+)", 1))
    return F.when(w.startswith("@") & (handle != ""), handle)


def link_host(word: Column | str) -> Column:
    """Host of a word starting with http:// or https:// (any case), lower-cased;
    NULL for other words or an empty host."""
    w = col_of(word)
    host = F.lower(F.regexp_extract(w, r"^(?i)https?://([^/?#]*)", 1))
    return F.when(F.lower(w).rlike("^https?://") & (host != ""), host)
