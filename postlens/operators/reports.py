"""Corpus analytics: hashtags, mentions, links, authors, landing and refetching,
duplicate texts and sentiment breakdowns.

Counts of distinct ids per group are computed in two aggregation levels
(first per ``(group, id)``, then per group). Both levels aggregate partially
on the map side, so a group that holds a large share of the rows (a popular
hashtag, the topic 'the', an automated account) is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators.joins import with_known_size


def _word_counts(posts: DataFrame, extract, name: str, marker: str, uses: str = "n_uses") -> DataFrame:
    """Per extracted value: occurrences and distinct post ids."""
    words = (posts.where(F.col("full_text").isNotNull() & (F.instr("full_text", marker) > 0))
             .select("id", F.explode(T.whitespace_words("full_text")).alias("w"))
             .select("id", extract(F.col("w")).alias(name))
             .where(F.col(name).isNotNull()))
    per_post = words.groupBy(name, "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_post.groupBy(name).agg(F.sum("_n").alias(uses), F.count(F.lit(1)).alias("n_posts"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """``(tag, n_uses, n_posts)``: hashtags case-insensitively, retweets included."""
    return _word_counts(posts, T.hashtag_of, "tag", "#")


def mention_counts(posts: DataFrame) -> DataFrame:
    """``(handle, n_uses, n_posts)``: mentioned handles, the 'RT @x:' prefix included."""
    return _word_counts(posts, T.mention_of, "handle", "@")


def link_domains(posts: DataFrame) -> DataFrame:
    """``(host, n_links, n_posts)``: web hosts that posts link to."""
    return _word_counts(posts, T.link_host, "host", "//", uses="n_links")


def retweet_share_by_topic(landed: DataFrame) -> DataFrame:
    """``(search, n_posts, n_retweets, retweet_share)`` over distinct landed ids with text."""
    per_post = (landed.where(F.col("id").isNotNull() & F.col("full_text").isNotNull())
                .groupBy("search", "id").agg(F.max(T.is_retweet("full_text").cast("int")).alias("_rt")))
    return (per_post.groupBy("search").agg(F.count(F.lit(1)).alias("n_posts"), F.sum("_rt").alias("n_retweets"))
            .withColumn("n_retweets", F.col("n_retweets").cast("bigint"))
            .withColumn("retweet_share", F.col("n_retweets") / F.col("n_posts")))


def refetch_overhead(landed: DataFrame) -> DataFrame:
    """``(search, n_rows, n_files, n_posts, rows_per_post)`` per landed topic."""
    return (landed.groupBy("search").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("id").alias("n_posts"), F.count("id").alias("_with_id"))
        .select("search", "n_rows", "n_files", "n_posts",
                F.try_divide(F.col("_with_id"), F.col("n_posts")).cast("double").alias("rows_per_post")))


def landing_lag(landed: DataFrame) -> DataFrame:
    """``(id, created_ts, first_landed_at, lag_seconds)`` per landed post id."""
    per_id = (landed.where(F.col("id").isNotNull())
              .select("id", T.parse_created_at("created_at").alias("c"), T.landing_time("file_name").alias("l"))
              .groupBy("id").agg(F.min("c").alias("created_ts"), F.min("l").alias("first_landed_at")))
    lag = F.unix_seconds("first_landed_at") - F.unix_seconds("created_ts")
    return per_id.withColumn("lag_seconds", lag)


def landing_stamps(landed: DataFrame) -> DataFrame:
    """``(file_name, landed_at, n_rows, n_posts, n_searches)`` per landed file."""
    return (landed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_posts"),
        F.count_distinct("search").alias("n_searches"))
        .select("file_name", T.landing_time("file_name").alias("landed_at"), "n_rows", "n_posts", "n_searches"))


def author_activity(posts: DataFrame) -> DataFrame:
    """``(user_id, n_posts, n_retweets, first_ts, last_ts, n_langs)`` per author."""
    ts = T.parse_created_at("created_at")
    return posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(T.is_retweet("full_text"), True)).alias("n_retweets"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        F.count_distinct("lang").alias("n_langs"))


def duplicate_texts(posts: DataFrame) -> DataFrame:
    """``(full_text, n_ids, min_id, max_id, n_authors)`` for texts posted under
    at least two ids (exact comparison; NULL and '' excluded)."""
    digest = F.unhex(F.sha2("full_text", 256)).alias("text")  # texts themselves are fetched for the result only
    written = posts.where(F.col("full_text") != "")
    ids = (written.select(digest, "id").distinct().groupBy("text")
           .agg(F.count("id").alias("n_ids"), F.min("id").alias("min_id"), F.max("id").alias("max_id")).where("n_ids >= 2"))
    authors = written.select(digest, "user_id").distinct().groupBy("text").agg(F.count("user_id").alias("n_authors"))
    texts = written.select(digest, F.col("id").alias("min_id"), "full_text")
    return (with_known_size(ids.join(authors, "text")).join(texts, ["text", "min_id"]).dropDuplicates(["text"])
            .select("full_text", "n_ids", "min_id", "max_id", "n_authors"))


def label_counts(label: str = "target") -> list:
    """Aggregates ``n_posts, n_pos, n_neu, n_neg`` of a label column."""
    return [F.count(F.lit(1)).alias("n_posts"),
            F.count(F.when(F.col(label) == 1, True)).alias("n_pos"),
            F.count(F.when(F.col(label) == 0, True)).alias("n_neu"),
            F.count(F.when(F.col(label) == -1, True)).alias("n_neg")]


def topic_ids(landed: DataFrame) -> DataFrame:
    """Distinct ``(search, id)`` pairs of landed posts."""
    return landed.where(F.col("id").isNotNull()).select("search", "id").distinct()


def sentiment_by_topic(labels: DataFrame, landed: DataFrame) -> DataFrame:
    """``(search, n_posts, n_pos, n_neu, n_neg, pos_share)``; labels are ``(_id, target)``,
    each post counted once per topic."""
    rows = topic_ids(landed).join(labels, F.col("id") == F.col("_id"))
    return (rows.groupBy("search").agg(*label_counts())
            .withColumn("pos_share", F.col("n_pos") / F.col("n_posts")))


def sentiment_by_day(labelled: DataFrame) -> DataFrame:
    """``(day, n_posts, n_pos, n_neu, n_neg)`` of labelled ``(_id, timestamp, target)`` rows."""
    rows = labelled.withColumn("day", T.utc_date("timestamp"))
    return rows.groupBy("day").agg(*label_counts())


def sentiment_by_topic_day(labelled: DataFrame, landed: DataFrame) -> DataFrame:
    """``(search, day, n_posts, n_pos, n_neu, n_neg, mean_label)``."""
    rows = (topic_ids(landed).join(labelled, F.col("id") == F.col("_id"))
            .withColumn("day", T.utc_date("timestamp")))
    return (rows.groupBy("search", "day").agg(*label_counts())
            .withColumn("mean_label", (F.col("n_pos") - F.col("n_neg")) / F.col("n_posts")))


def sentiment_by_author(labels: DataFrame, landed: DataFrame) -> DataFrame:
    """``(user_id, n_posts, n_pos, n_neu, n_neg)``; an id's author is the smallest
    non-NULL ``user.id`` of its landed copies."""
    authors = (landed.where(F.col("id").isNotNull())
               .groupBy("id").agg(F.min(F.col("user.id")).alias("user_id")))
    rows = labels.join(authors, F.col("_id") == F.col("id"), "left")
    return rows.groupBy("user_id").agg(*label_counts())


def store_label_changes(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``(old_target, new_target, n_ids, n_text_changed)`` for ids in both tables."""
    old = stored.select("_id", F.col("target").alias("old_target"), F.col("full_text").alias("old_text"))
    rows = new_rows.join(old, "_id")
    changed = F.col("old_text").isNull() | (F.col("old_text") != F.col("full_text"))
    return rows.groupBy("old_target", F.col("target").alias("new_target")).agg(
        F.count(F.lit(1)).alias("n_ids"), F.count(F.when(changed, True)).alias("n_text_changed"))


def out_of_lexicon_terms(cleaned: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``(term, n_occurrences, n_posts)``: cleaned words longer than one character
    that neither the lexicon nor the modifiers know."""
    known = lexicon.select("token").unionByName(modifiers.select("token")).distinct()
    words = (cleaned.select("_id", F.explode(F.split("full_text", " ", -1)).alias("term"))
             .where(F.char_length("term") > 1))
    unknown = words.join(F.broadcast(known), F.col("term") == F.col("token"), "left_anti")
    per_post = unknown.groupBy("term", "_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_post.groupBy("term").agg(F.sum("_n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_posts"))


def topic_sentiment_trend(by_topic_day: DataFrame) -> DataFrame:
    """``(search, day, n_posts, pos_share, prev_day, pos_share_change)``: each topic's
    daily positive share and its change against the topic's previous day with
    posts. The window holds one row per topic and day."""
    previous = Window.partitionBy("search").orderBy("day")
    share = F.col("n_pos") / F.col("n_posts")
    rows = by_topic_day.where(F.col("day").isNotNull()).select("search", "day", "n_posts", share.alias("pos_share"))
    return (rows.withColumn("prev_day", F.lag("day").over(previous))
            .withColumn("pos_share_change", F.col("pos_share") - F.lag("pos_share").over(previous)))


def author_topic_reach(landed: DataFrame) -> DataFrame:
    """``(user_id, n_topics, n_posts)``: per author of landed posts, the distinct
    topics their posts were fetched under and their distinct posts."""
    rows = landed.where(F.col("user.id").isNotNull() & F.col("id").isNotNull()).select(
        F.col("user.id").alias("user_id"), "search", "id")
    topics = rows.select("user_id", "search").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("n_topics"))
    posts = rows.select("user_id", "id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"))
    return topics.join(posts, "user_id")


def lexicon_coverage_by_day(cleaned: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``(day, n_words, n_known, coverage)``: per UTC day of creation, the cleaned
    words longer than one character and the share the lexicon or modifiers know."""
    known = lexicon.select("token").unionByName(modifiers.select("token")).distinct().withColumn("_known", F.lit(1))
    words = (cleaned.select(T.utc_date("timestamp").alias("day"), F.explode(F.split("full_text", " ", -1)).alias("w"))
             .where(F.char_length("w") > 1))
    tagged = words.join(F.broadcast(known), F.col("w") == F.col("token"), "left")
    return (tagged.groupBy("day").agg(F.count(F.lit(1)).alias("n_words"), F.count("_known").alias("n_known"))
            .withColumn("coverage", F.col("n_known") / F.col("n_words")))


def store_staleness(store: DataFrame, landed: DataFrame, fresh: DataFrame) -> DataFrame:
    """``(age_days, n_ids, n_same, n_changed, n_dropped)`` of stored ids that also landed.

    ``fresh`` holds each landed id's cleaned text, no row when cleaning drops it. Ages are full days
    between an id's time (its bits above 22, in milliseconds) and that of the newest landed id.
    """
    newest = landed.select(F.max(F.shiftright("id", 22))).scalar()
    age = F.floor((newest - F.shiftright("_id", 22)) / F.lit(86_400_000)).cast("bigint")
    ids = landed.where(F.col("id").isNotNull()).select(F.col("id").alias("_id")).distinct()
    texts = fresh.select("_id", F.struct("full_text").alias("fresh"))
    both = (store.select("_id", F.col("full_text").alias("stored")).join(ids, "_id", "left_semi")
            .join(texts, "_id", "left").withColumn("age_days", age))
    same = F.col("fresh").isNotNull() & F.col("fresh.full_text").eqNullSafe(F.col("stored"))
    return both.groupBy("age_days").agg(
        F.count("*").alias("n_ids"), F.count_if(same).alias("n_same"),
        F.count_if(F.col("fresh").isNotNull() & ~same).alias("n_changed"),
        F.count_if(F.col("fresh").isNull()).alias("n_dropped"))


def topic_overlap(topics: DataFrame, matches: DataFrame) -> DataFrame:
    """``(stamp, topic_a, topic_b, n_shared, n_a, n_b)``: pairs of one snapshot's topics that share posts.

    ``topics`` has ``stamp, search``; ``matches`` has ``search, id``. Each post's own topics are paired and counted
    where the post lies, so matches are moved once, however many topics stood in one snapshot with theirs.
    """
    listed = topics.select("stamp", "search").distinct()
    pairs = (listed.select("stamp", F.col("search").alias("topic_a"))
             .join(listed.select("stamp", F.col("search").alias("topic_b")), "stamp").where("topic_a < topic_b"))
    found = with_known_size(matches.groupBy("id").agg(F.array_sort(F.collect_set("search")).alias("topics")))
    shared = (found.where("id is not null").select("topics", F.posexplode("topics").alias("place", "topic_b"))
              .select(F.explode(F.slice("topics", F.lit(1), F.col("place"))).alias("topic_a"), "topic_b")
              .groupBy("topic_a", "topic_b").agg(F.count("*").alias("n_shared")))
    sizes = found.select(F.explode("topics").alias("search")).groupBy("search").agg(F.count("*").alias("n"))
    return (pairs.join(shared, ["topic_a", "topic_b"])
            .join(sizes.toDF("topic_a", "n_a"), "topic_a").join(sizes.toDF("topic_b", "n_b"), "topic_b")
            .select("stamp", "topic_a", "topic_b", "n_shared", "n_a", "n_b"))
