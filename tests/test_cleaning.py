"""Cleaning of raw posts: hand-derived cases and laws."""

import re

import pytest
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators import cleaning as C
from postlens.operators import store as S

RAW = "id BIGINT, created_at STRING, full_text STRING"
DATE = "Fri Jul 01 10:00:00 +0000 2022"

# (input text, cleaned text or None when the post gives no row)
CASES = [
    ("RT @a: hi", None),
    ("RTX is fast", None),
    (None, None),
    ("rt hi", "rt hi"),
    ("@bob Hello #x http://a https://b World", "hello world"),
    ("hi\n#tag", "hitag"),
    ("#tag\nhi there", "there"),
    ("(@bob) HTTP://X.co www.x.co", "bob httpxco wwwxco"),
    ("&#35;tag", "tag"),
    ("#a @b https://x", None),
    ("#a  #b", ""),
    ("", ""),
    ("Tom &amp; Jerry", "tom  jerry"),
    ("&amp;lt;", "lt"),
    ("Don't café", "dont caf"),
]


def test_cleaning_cases(spark):
    rows = [(i, DATE, text) for i, (text, _) in enumerate(CASES)]
    got = {r["_id"]: r["full_text"] for r in C.clean_text(spark.createDataFrame(rows, RAW)).collect()}
    expected = {i: out for i, (_, out) in enumerate(CASES) if out is not None}
    assert got == expected


def test_bad_date_keeps_post_with_null_time(spark):
    df = spark.createDataFrame([(1, "not a date", "hi"), (2, None, "yo")], RAW)
    got = {(r["_id"], r["timestamp"], r["full_text"]) for r in C.clean_text(df).collect()}
    assert got == {(1, None, "hi"), (2, None, "yo")}


def test_copies_merge_to_smallest(spark):
    df = spark.createDataFrame([(1, DATE, "a b"), (1, DATE, "a b"), (2, DATE, "zeta"), (2, DATE, "Alpha"),
                                (3, DATE, "Zebra &amp;"), (3, DATE, "apple")], RAW)
    one = {r["_id"]: r["full_text"] for r in C.clean_text(df).collect()}
    # The smallest raw copy decides, before decoding and lower-casing.
    assert one == {1: "a b", 2: "alpha", 3: "zebra "}
    counts = {r["id"]: r["n_copies"] for r in C.reassemble_text(df).collect()}
    assert counts == {1: 2, 2: 2, 3: 2}


def test_null_ids_give_nothing(spark):
    df = spark.createDataFrame([(None, DATE, "hello"), (3, DATE, "x")], RAW)
    assert [r["_id"] for r in C.clean_text(df).collect()] == [3]


def test_token_operators(spark):
    posts = spark.createDataFrame([(1, " a #b @c http:d https:e HTTP:f "), (2, None), (3, "")], "id BIGINT, full_text STRING")
    tokens = {r["id"]: r["tokens"] for r in C.drop_hashtags(posts).collect()}
    assert tokens == {1: ["", "a", "@c", "http:d", "https:e", "HTTP:f", ""], 3: [""]}
    assert {r["id"]: r["tokens"] for r in C.drop_mentions(posts).collect()}[1] == [
        "", "a", "#b", "http:d", "https:e", "HTTP:f", ""]
    assert {r["id"]: r["tokens"] for r in C.drop_urls(posts).collect()}[1] == ["", "a", "#b", "@c", "HTTP:f", ""]
    split = sorted((r["id"], r["pos"], r["token"]) for r in C.split_tokens(posts).collect())
    assert split[:2] == [(1, 0, ""), (1, 1, "a")] and (3, 0, "") in split and all(i != 2 for i, _, _ in split)


def test_cleaned_text_law_on_odd_rows(spark, odd):
    raw = spark.read.parquet(f"{odd}/landed_posts.parquet").select("id", "created_at", "full_text")
    cleaned = C.clean_text(raw)
    texts = [r["full_text"] for r in cleaned.collect()]
    assert texts and all(re.fullmatch(r"[a-z0-9 ]*", t) for t in texts)
    # Repeating every raw row changes nothing.
    assert sorted(map(tuple, C.clean_text(raw.unionByName(raw)).collect()), key=repr) == sorted(
        map(tuple, cleaned.collect()), key=repr)
    # One row per (id, timestamp).
    assert cleaned.count() == cleaned.select("_id", "timestamp").distinct().count()


def test_upsert_replaces_and_is_idempotent(spark):
    store = spark.createDataFrame([(1, "a", 0), (2, "b", 1)], "_id BIGINT, full_text STRING, target INT")
    new = spark.createDataFrame([(2, "c", -1), (3, "d", 1)], "_id BIGINT, full_text STRING, target INT")
    once = S.upsert(store, new)
    twice = S.upsert(once, new)
    expected = [(1, "a", 0), (2, "c", -1), (3, "d", 1)]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_clean_and_label_independent_of_partitioning(spark, sf001, partitions):
    raw = spark.read.parquet(f"{sf001}/landed_posts.parquet").select("id", "created_at", "full_text")
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    modifiers = spark.read.parquet(f"{sf001}/modifiers.parquet")
    base = sorted(map(tuple, S.clean_and_label(raw, lexicon, modifiers).collect()), key=repr)
    other = sorted(map(tuple, S.clean_and_label(raw.repartition(partitions), lexicon, modifiers).collect()), key=repr)
    assert base == other
    ids = [r[0] for r in base]
    assert len(ids) == len(set(ids))


def test_retweet_prefix_is_a_parameter(spark):
    df = spark.createDataFrame([(1, "RT x"), (2, "MT y"), (3, None)], "id BIGINT, full_text STRING")
    assert [r["id"] for r in C.drop_retweets(df, prefix="MT").collect()] == [1]
    assert sorted(r["id"] for r in C.drop_retweets(df).where(F.lit(True)).collect()) == [2]


def test_strip_symbols_keeps_only_ascii_letters_digits_and_spaces(spark):
    text = "".join(map(chr, [*range(1, 0x3000), 0xFF21, 0xFFFD, 0x1D400, 0x1F600]))
    row = spark.createDataFrame([(text,)], "text STRING").select(T.strip_symbols("text")).first()
    assert row[0] == " 0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
