"""Headlines, snapshots, search and paging."""

import re

import pytest
from pyspark.sql import functions as F

from postlens.functions.html import find_lead_headline
from postlens.operators import reports as R
from postlens.operators import topics as O

PAGE = '<html><body><div class="x">no</div><div class="lead carouselTeaser">{}</div>' \
       '<div class="carouselTeaser"><h2>Second container</h2></div></body></html>'

# (markup inside the first container, topic)
HEADLINES = [
    ("<h2>Harbour: strike ends</h2>", "harbour"),
    ("<h2> U.S. votes</h2>", "us"),
    ("<h2>The end</h2>", "the"),
    ("<h2><span>Live</span> Floods rise</h2>", "floods"),
    ("<h2>Rail&nbsp;strike</h2>", "rail"),
    ("<h2>*** news</h2>", ""),
    ("<h2>Été<br>arrive</h2>", "t"),
    ("<p>no heading here</p>", ""),
]


def test_headline_topics(spark):
    pages = [(i, "https://www.worldwire.example/en/x", PAGE.format(m)) for i, (m, _) in enumerate(HEADLINES)]
    pages += [(100, "https://www.worldwire.example/en/y", "<div><h2>Not a container</h2></div>"),
              (101, "https://www.worldwire.example/en/z", None),
              (102, "https://other.example/en", PAGE.format("<h2>Skip me</h2>"))]
    df = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING").withColumn(
        "fetched_at", F.lit("2026-06-01 10:20:30").cast("timestamp"))
    got = {r["page_id"]: (r["search"], r["stamp"]) for r in O.extract_topics(df).collect()}
    expected = {i: (t, "20260601102030") for i, (_, t) in enumerate(HEADLINES)}
    expected.update({100: ("", "20260601102030"), 101: ("", "20260601102030")})
    assert got == expected


def test_headline_parser_details():
    assert find_lead_headline(PAGE.format("<h2> <span>x</span> y</h2>")) == " "
    assert find_lead_headline("<div class='carouselTeaser'><h2>a &amp; b</h2></div>") == "a & b"
    assert find_lead_headline("<div class='carouselTeaser'></div><div class='carouselTeaser'><h2>b</h2></div>") is None


LINES = "file_name STRING, line_no INT, line STRING"


def test_headline_text_nodes():
    page = "<div class=carouselTeaser>{}</div>"
    cases = {"<h2>5 < 6 wins</h2>": "5 < 6 wins", "<h2>a<!-- b -->c</h2>": "a", "<h2>R&amp;D < <b>x</b> y</h2>": "R&D < ",
             "<div/><h2>inside</h2>": "inside", "<h2></h2><h2>second</h2>": "second", "<h2>open < ": "open < "}
    assert {x: find_lead_headline(page.format(x) if "</h2>" in x else page[:26] + x) for x in cases} == cases


def test_snapshot_lines_that_are_hardly_json(spark):
    lines = {'{"search": "a"} trailing': None, '{"search": "a", "search": "b"}': "b", '{"search": "x"}, {"search": "y"}': None,
             '{"search": 5}': "", '{"search": ["z"]}': "", "{}": "", "null": None, "": None, "[1]": None, '"s"': None,
             ' {"a": {"search": "q"}, "search": " \\u00e9 "} ': " é "}
    rows = [("genericspider_1", i, x) for i, x in enumerate(lines)]
    found = O.parse_snapshot_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string")).collect()
    assert {r.line_no: r.search for r in found} == {i: v for i, v in enumerate(lines.values()) if v is not None}


def test_snapshot_parsing_and_latest(spark):
    lines = spark.createDataFrame([
        ("genericspider_20220701100000", 1, '{"search": "old"}'),
        ("genericspider_20220701100100", 1, '{"search": "new"}'),
        ("genericspider_20220701100100", 2, '{"search": "New"}'),
        ("genericspider_20220701100100", 3, '{"search": 5}'),
        ("genericspider_12.tmp", 1, '{"search": "bad name"}'),
        ("notes_20220701.txt", 1, '{"search": "other"}'),
        ("genericspider_20220701100000", 2, '{"search": "\\u00e9t\\u00e9"'),
        ("genericspider_20220701090000", None, None),
    ], LINES)
    topics = O.parse_snapshot_lines(lines)
    assert sorted((r["stamp"], r["search"]) for r in topics.collect()) == [
        (20220701100000, "old"), (20220701100100, ""), (20220701100100, "New"), (20220701100100, "new")]
    latest = sorted(r["search"] for r in O.latest_topics(topics).collect())
    assert latest == ["New", "new"]
    stamps = {r["file_name"]: (r["stamp"], r["valid"], r["n_lines"]) for r in O.snapshot_stamps(lines).collect()}
    assert stamps["genericspider_12.tmp"] == (None, False, 1)
    assert stamps["genericspider_20220701090000"] == (20220701090000, True, 0)


@pytest.mark.parametrize("newest", ['{}', '{"search": " "}'])
def test_blank_newest_snapshot_gives_no_topic(spark, newest):
    lines = spark.createDataFrame([("genericspider_20220701100000", 1, '{"search": "old"}'),
                                   ("genericspider_20220701100100", 1, newest)], LINES)
    assert O.latest_topics(O.parse_snapshot_lines(lines)).count() == 0


def test_topic_changes_across_days(spark):
    rows = [(f"genericspider_{s}", 1, f'{{"search": "{t}"}}') for s, t in [
        ("20260601230000", "a"), ("20260602010000", "a"), ("20260602020000", "b"), ("20260604000000", "b"),
        ("20260604000100", "c")]]
    changes = O.topic_changes(O.parse_snapshot_lines(spark.createDataFrame(rows, LINES)), day_digits=6)
    got = sorted((r["stamp"], tuple(r["topics"]), r["changed"]) for r in changes.collect())
    assert [c for *_, c in got] == [True, False, True, False, True]


POSTS = "id BIGINT, full_text STRING"


def test_no_cartesian_product_in_search_plan(spark, sf001):
    from postlens.plans import search
    plan = search.topic_sentiment(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_overlap_pairs_topics_where_their_posts_lie(spark):
    topics = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "b"), (2, "a"), (2, "b"), (3, "d")], "stamp long, search string")
    matches = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1), ("a", 2), ("b", 2), ("c", 2), ("b", 3), ("d", 1)], "search string, id long")
    found = R.topic_overlap(topics, matches)
    assert sorted(map(tuple, found.collect())) == [(1, "a", "b", 2, 2, 3), (1, "a", "c", 1, 2, 1), (1, "b", "c", 1, 3, 1), (2, "a", "b", 2, 2, 3)]
    # Joined by post, each match would be copied for every topic that ever stood beside its own.
    assert not re.search(r"Join \[[^\]]*\bid#", found._jdf.queryExecution().executedPlan().toString())
