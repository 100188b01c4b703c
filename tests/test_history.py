"""Replayed runs, missed posts and retweets, against plain versions."""

from collections import Counter

from helpers import duck, rows_of, sql_rows
from pyspark.sql import functions as F
from postlens.operators import history as H
from postlens.plans import history as plans


def test_runs_at_the_time_of_a_post_and_hours_without_runs(spark):
    def post(second):
        return (second * 1000 - 1288834974657) << 22

    start = 1_780_000_000
    runs = spark.createDataFrame([(7, start, "a"), (5, start, "a"), (8, start + 9000, "a"), (9, start + 50, "b")],
                                 "page_id long, at long, search string").withColumn("fetched_at", F.timestamp_seconds("at"))
    posts = [("a", post(start)), ("a", post(start + 1)), ("a", post(start + 9001)), ("b", post(start - 99_999)), ("c", post(start))]
    found = H.next_run(spark.createDataFrame(posts, "search string, id long"), runs)
    assert sorted((r.search, r.id, r.page_id) for r in found.collect()) == sorted(
        [("a", post(start), 5), ("a", post(start + 1), 8), ("b", post(start - 99_999), 9)])


def test_chains_of_retweets(spark):
    # Made-up posts; the numbers are (id, author).
    posts = [(5, "hello", 1), (3, "hello", 2), (6, "RT @a: hello", 3), (7, "RT @b_1: RT @a: hello", 3), (8, "RT @c: hello", None),
             (9, "RT @a: ", 4), (10, "RT @a:hello", 4), (11, "rt @a: hello", 4), (12, "RT @a: unknown", 4), (13, None, 4), (14, "", 4)]
    found = H.retweets_by_original(spark.createDataFrame(posts, "id long, full_text string, user_id long"))
    assert [tuple(r) for r in found.collect()] == [(3, 3, 1)]


def test_retweet_reach_equals_its_statement(spark, sf001):
    found = plans.retweet_reach(spark, sf001)
    assert rows_of(found.drop("target")) == sql_rows(duck(sf001), plans.RETWEETS_BY_ORIGINAL_SQL)
    assert len(Counter(r.target for r in found.collect())) > 2


def test_no_post_goes_through_all_later_ones(spark):
    # For a frame that ends at the last row, Spark goes through the rest of the hour again for each post.
    matches = spark.createDataFrame([("a", 1 << 60)], "search string, id long")
    runs = spark.createDataFrame([(1, "a")], "page_id long, search string").withColumn("fetched_at", F.current_timestamp())
    found = H.next_run(matches, runs)
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
