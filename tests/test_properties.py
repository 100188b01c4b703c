"""Property checks of cleaning against a direct per-text implementation."""

import html
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators import cleaning as C

PIECES = st.sampled_from(["RT", "rt", "#tag", "@bob", "http://x.co", "https:", "HTTP://Y", " ", "  ", "&amp;",
                          "&lt;3", "&#39;", "&amp;amp;", "Café", "\n", " ", "Good", "bad!", "", "a"])
TEXTS = st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=8).map("".join)), min_size=1, max_size=25)


def clean_directly(text):
    if text is None or text.startswith("RT"):
        return None
    kept = [t for t in text.split(" ") if not t.startswith(("#", "@", "http:", "https:"))]
    if not kept:
        return None
    return re.sub("[^A-Za-z0-9 ]", "", html.unescape(" ".join(kept))).lower()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_clean_text_matches_direct_cleaning(spark, texts):
    rows = [(i, "Fri Jul 01 10:00:00 +0000 2022", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id BIGINT, created_at STRING, full_text STRING")
    got = {r["_id"]: r["full_text"] for r in C.clean_text(df).collect()}
    expected = {i: c for i, t in enumerate(texts) if (c := clean_directly(t)) is not None}
    assert got == expected
    assert all(re.fullmatch("[a-z0-9 ]*", v) for v in got.values())


def test_stamps_tell_the_repeated_hour_apart(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 01:30 local time, before and after the clocks go back; 02:30 UTC when 02:30 is missing there;
        # then a time before the epoch and none.
        times = spark.createDataFrame([(1793511000,), (1793514600,), (1772937000,), (-1,), (None,)], "s LONG")
        found = times.select(T.format_stamp(F.timestamp_seconds("s")), T.utc_date(F.timestamp_seconds("s")).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert list(map(tuple, found)) == [("20261101053000", "2026-11-01"), ("20261101063000", "2026-11-01"),
                                       ("20260308023000", "2026-03-08"), ("19691231235959", "1969-12-31"), (None, None)]
