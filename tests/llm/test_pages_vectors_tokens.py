"""Page text, vectors, token files and BPE on small invented inputs."""

import base64
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from postlens.llm import bpe, pages, token_files, vectors
from postlens.llm.graph import connected_components

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class='x'>
<div class="site-header"><p>Site &amp; Co</p></div><div class=menu><a href=/>Home</a></div>
<div class="c1"><h2>Title {0}</h2><p>Text&nbsp;{0} is   <b>lo</b>ng &lt;here&gt;<br>and goes on<p>for a while, number {0}.
<div class="c2">The same in every page.</div></div>
<div id="comments"><p>Reader {0} says hello</p></div><form><p>Sign up</p></form><footer>&copy; {0}</footer></body>"""


def test_page_text(spark):
    rows = [(i, f"https://Site.example/{i}", PAGE.format(i), "clash") for i in range(6)]
    rows += [(10, None, None, None), (11, "no address", "", None), (12, "http://other.example", "just < text", None),
             (13, "http://other.example/2", "<div>" * 3000 + "deep", None), (13, "http://other.example/2", "<p title='", None)]
    found = pages.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string"))
    assert found.columns == ["page_id", "url", "html", "host", "main_text"]
    texts = sorted((r.page_id, r.main_text) for r in found.collect())
    for i in range(6):
        assert texts[i][1] == f"Title {i} Text {i} is long <here> and goes on for a while, number {i}."
    assert [t for _, t in texts[6:9]] == ["", "", "just < text"] and len(texts) == len(rows)
    assert "deep" in {t for _, t in texts[9:]}


@pytest.mark.parametrize("body, text", [
    ("<div class=content><p>{1}</p></div>", "{1}"),
    ("<ul><li>{1}</li><li>last</li></ul>", "{1} last"),
    ("<table><tr><td>{1}</td><td>last</td></tr></table>", "{1} last")])
def test_page_text_keeps_what_stands_beside_the_longest_part(spark, body, text):
    page = "<nav>Home</nav><article><h1>Title {0}</h1><p>Lead {0}</p>" + body + "<p>End {0}</p></article>"
    long = [f"{i} " + "many words " * 40 for i in range(5)]
    rows = [(i, "http://a.example/" if i < 4 else "http://b.example/", page.format(i, long[i])) for i in range(5)]
    found = pages.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in found:
        i = r.page_id
        assert r.main_text == " ".join(f"Title {i} Lead {i} {text.format(i, long[i])} End {i}".split())


def test_copies_of_a_page_do_not_make_its_text_the_templates(spark):
    page = "<article><h1>Title {0}</h1><p>Some text, number {0}</p>{1}</article><div class=box>Printed</div>"
    own = "<ul><li>only here</li></ul><blockquote>a quote</blockquote>"
    rows = [(i, "http://a.example/", page.format(max(i, 5), own if i <= 5 else "")) for i in range(11)]
    found = pages.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in found:
        i = max(r.page_id, 5)
        assert r.main_text == f"Title {i} Some text, number {i}" + " only here a quote" * (i == 5)


def texts_of(spark, sources, url="http://a.example/"):
    rows = [(i, url, x) for i, x in enumerate(sources)]
    found = pages.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.main_text for r in found.orderBy("page_id").collect()]


def test_what_a_template_prints_is_left_out_whatever_its_element(spark):
    legal = "All rights to these pages and their pictures belong to their owners. " * 30
    page = ("<body><p class='cookie-notice'>We use cookies</p><p>Welcome to the site</p><div><h1>Title {0}</h1><p>Text {0}</p>"
            "<p class=advert>Buy now {0}</p></div><p>" + legal + "</p></body>")
    assert texts_of(spark, [page.format(i) for i in range(8)]) == [f"Title {i} Text {i}" for i in range(8)]


def test_a_name_alone_removes_nothing_from_an_article(spark):
    page = "<article><h1>Title {0}</h1><p>Text {0}</p>{1}<div class=share>Share {0}</div></article>"
    parts = ["<section class=social-history>Weavers</section>", "<div id='search-trends'>Rising</div>", "<p class=alert-levels>Red</p>",
             "<div class=related>Kin</div>"]
    words = ["Weavers", "Rising", "Red", "Kin"]
    several = texts_of(spark, [page.format(i, parts[i] if i < 4 else "") for i in range(9)])
    assert several == [f"Title {i} Text {i}" + (f" {words[i]}" if i < 4 else "") for i in range(9)]
    alone = "<div class=post><h1>One</h1><div class=social-history>Weavers</div></div><div class='ad box'>Buy</div>"
    assert texts_of(spark, [alone]) == ["One Weavers"]


def test_vectors_match_all_cosines(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 16))
    x[100:180] = x[0] + 0.05 * rng.standard_normal((80, 16))  # a large group
    x[180:200] = x[1]  # equal ones
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], [1e300] * 16]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert sum(found[i].n_links for i in range(300)) >= 0.9 * links.sum()
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert {found[i].component_id for i in [0, *range(100, 180)]} == {0}
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(1000, 1007))


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = np.ones(12) + 0.02 * rng.standard_normal((90, 12))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vectors, "BLOCK", 16)
    found = vectors.near_duplicate_vectors(frame).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(89, 0)}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}}


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_files(spark, tmp_path, block):
    files = {"a": [5, 9, 9, 1, 2], "b": [9], "c": [], "d": [1, 2, 3, 4, 9, 7, 9]}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes() + b"\x01" * (name == "a"))
    found = token_files.document_lengths(spark, str(tmp_path), 9, block_tokens=block)
    got = sorted((os.path.basename(r.file), r.first_token, r.n_tokens) for r in found.collect())
    assert got == [("a", 0, 1), ("a", 2, 0), ("a", 3, 2), ("b", 0, 0), ("d", 0, 4), ("d", 5, 1)]


def test_token_files_of_a_store_that_only_spark_opens(spark, tmp_path, monkeypatch):
    (tmp_path / "a").write_bytes(np.array([1, 2, 9] * 5, "<u2").tobytes() + b"x")

    def unknown(name):
        raise pa.ArrowInvalid(name)

    monkeypatch.setattr(token_files, "_opened", unknown)
    found = token_files.document_lengths(spark, str(tmp_path), 9, block_tokens=4).collect()
    assert sorted((r.first_token, r.n_tokens) for r in found) == [(i * 3, 2) for i in range(5)]


def test_token_files_are_never_read_whole(spark, tmp_path):
    (tmp_path / "a b%20.bin").write_bytes(np.array([1, 2, 9] * 50, "<u2").tobytes())
    limit = "spark.sql.sources.binaryFile.maxLength"  # the largest file that may become one value
    spark.conf.set(limit, 100)
    try:
        found = token_files.document_lengths(spark, str(tmp_path), 9, block_tokens=40).collect()
    finally:
        spark.conf.unset(limit)
    assert sorted((r.first_token, r.n_tokens) for r in found) == [(i * 3, 2) for i in range(50)]


def test_bpe_equals_merging_pairs(spark, tmp_path):
    tiktoken = pytest.importorskip("tiktoken")
    # A small made-up vocabulary: all bytes, then merges.
    entries = [bytes([i]) for i in range(256)] + [b"ab", b"aa", b" a", b"abab", b"ba", b"aab", b"\xc3\xa9", b"aaaa", b" ab"]
    (tmp_path / bpe.RANK_FILE).write_text("".join(f"{base64.b64encode(e).decode()} {i}\n" for i, e in enumerate(entries)))
    known = tiktoken.Encoding("made-up", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={e: i for i, e in enumerate(entries)})
    rng = np.random.default_rng(0)
    texts = [None, "", "é🎉", "ab" * 400] + ["".join(rng.choice(list("aab \né"), 30)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = bpe.with_decoded(bpe.with_tokens(docs, str(tmp_path)), str(tmp_path))
    for r in found.collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == known.encode_ordinary(r.text or "")
        assert r.n_tokens == len(r.token_ids) // 4 and r.decoded.decode() == (r.text or "")


def test_bpe_splits_ascii_texts_alike_with_both_patterns():
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choices("ab1 '\n\t\x1c\x1f\x0b\r.stdlvrem\x00\x7f-", k=12))
        assert re.findall(bpe.ASCII_PATTERN, text) == regex.findall(bpe.SPLIT_PATTERN, text)
