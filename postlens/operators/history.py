"""What past runs fetched or passed over, and how posts spread through retweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators.joins import with_known_size

#: What a retweet starts with; a retweet of a retweet has several.
RETWEET_PREFIXES = "^(RT @[A-Za-z0-9_]+: )+"


def next_run(matches: DataFrame, runs: DataFrame) -> DataFrame:
    """``(search, id, page_id)``: the first run of each match's topic at or after the creation of the post.

    ``runs`` has ``page_id``, ``fetched_at`` and ``search``; runs at the same time go by ``page_id``. Posts newer than
    the topic's last run are left out. Posts and runs of a topic are put in order hour by hour, so a topic of any size
    is spread over tasks. Where no run follows within the hour, the first of the next hour with runs is taken.
    """
    kind = "search string, at timestamp, id bigint, page_id bigint"
    both = (matches.select("search", T.id_time("id").alias("at"), "id", F.lit(None).cast("bigint").alias("page_id"))
            .unionByName(runs.select("search", F.col("fetched_at").alias("at"), F.lit(None).cast("bigint").alias("id"), "page_id"))
            .to(matches.sparkSession.createDataFrame([], kind).schema)
            .withColumn("hour", F.floor(F.unix_seconds("at") / 3600)))
    hours = both.where("page_id is not null").groupBy("search", "hour").agg(
        F.min(F.struct("at", "page_id"))["page_id"].alias("first"))
    hours = both.select("search", "hour").distinct().join(hours, ["search", "hour"], "left")
    # Both windows go backwards in time: Spark carries on a frame that starts at the first row, but goes through one
    # that ends at the last row again for every row.
    later = Window.partitionBy("search").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("search", "hour", F.last("first", ignorenulls=True).over(later).alias("next_hours"))
    # A post created at the very time of a run is fetched by it.
    following = (Window.partitionBy("search", "hour").orderBy(F.desc("at"), F.col("page_id").isNotNull().desc(), F.desc("page_id"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("in_hour", F.last("page_id", ignorenulls=True).over(following)).where("id is not null")
    return (found.join(hours, ["search", "hour"]).select("search", "id", F.coalesce("in_hour", "next_hours").alias("page_id"))
            .where("page_id is not null"))


def missed_matches(matches: DataFrame, landed: DataFrame) -> DataFrame:
    """``(search, id)``: matches older than their topic's newest landed post that never landed for the topic."""
    ids = landed.where("id is not null").select("search", "id")
    newest = with_known_size(ids.groupBy("search").agg(F.max("id").alias("newest")))
    return matches.join(newest, "search").where("id < newest").join(ids, ["search", "id"], "left_anti").select("search", "id")


def retweets_by_original(posts: DataFrame) -> DataFrame:
    """``(_id, n_retweets, n_authors)``: each post that was retweeted, and by how many authors.

    A retweet's original is the oldest post with exactly the text that follows the retweet's prefixes. Texts are compared
    by their SHA-256 digests, so no text is moved between tasks, and retweets of one text are counted where they lie.
    """
    digest = F.unhex(F.sha2("source", 256))
    source = F.regexp_replace("full_text", RETWEET_PREFIXES, "")
    retweets = (posts.where(F.col("full_text").rlike(RETWEET_PREFIXES)).select("user_id", source.alias("source"))
                .where("source != ''").groupBy(digest.alias("text"), "user_id").agg(F.count(F.lit(1)).alias("n")))
    counts = with_known_size(retweets.groupBy("text").agg(F.sum("n").alias("n_retweets"), F.count("user_id").alias("n_authors")))
    texts = posts.where("full_text is not null").select("id", F.unhex(F.sha2("full_text", 256)).alias("text"))
    originals = texts.join(counts.select("text"), "text", "left_semi").groupBy("text").agg(F.min("id").alias("_id"))
    return originals.join(counts, "text").select("_id", "n_retweets", "n_authors")
