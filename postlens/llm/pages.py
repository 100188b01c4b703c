"""Main text of web pages, by templates deduced from pages of the same host.

A page is a series of tokens: its elements, each named by its path, and its blocks of text. Tokens that occur on the same
pages of a host, equally often, form a class. Classes that are large and found on most pages come from the host's
template: what it prints itself, and the elements whose content it fills in. They are nested: a token counts only if the
element around it belongs to the template, too. What is left in the template's slots is the article, apart from slots for
menus, adverts and the like.

Pages with the same text count once. Occurrences are compared by a checksum over pages, summed up in partial
aggregations, so hosts may have any size.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import scratch_path

#: Elements whose nesting makes up a page's structure.
CONTAINERS = frozenset("html head body div section article main header footer nav aside form ul ol li dl table tbody "
                       "tr td th figure blockquote details dialog fieldset menu p".split())
#: Elements whose text a template prints as a whole or not at all.
WHOLES = frozenset("p ul ol dl table".split())
#: Elements within a line; all others end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
#: Elements whose content is never text to read.
UNREAD = frozenset("script style title noscript template textarea iframe object svg math select button canvas".split())
#: Elements that hold no part of an article.
ASIDES = frozenset("nav footer aside form dialog menu".split())
#: Names in a class, id or role that say the same, if they consist of such words and OTHER_WORDS alone.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion sidebar aside nav navbar "
    "navigation menu breadcrumb breadcrumbs footer contentinfo complementary comment comments disqus replies respond "
    "cookie cookies consent notice notices alert popup modal newsletter subscribe subscription signup login share "
    "sharing social related recommended recommendations widget toolbar pagination pager search skip hidden".split())
OTHER_WORDS = frozenset("area bar block bottom box button buttons container content form item items left link links list main "
                        "page right section site slot text top unit wrap wrapper".split())
#: Page headers; inside an article they hold its title.
HEADER_NAMES = frozenset("header masthead banner".split())
#: Elements that a new one of the same kind closes, unless the second kind lies between.
CLOSES = {"li": {"ul", "ol", "menu"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

#: Distinct pages on which a template's tokens are found at least, and tokens that share their occurrences.
LEAST_PAGES, LEAST_TOKENS = 3, 2

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""",
    re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_UNSEEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HOST = re.compile(r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)")


@dataclass
class Page:
    """Containers in page order, and the blocks of text that may belong to the article."""

    parents: list[int] = field(default_factory=lambda: [-1])
    paths: list[int] = field(default_factory=lambda: [0])
    doubtful: list[bool] = field(default_factory=lambda: [False])  # within an article, but named like an aside
    whole: list[int] = field(default_factory=lambda: [-1])  # the paragraph, list or table that a container is part of
    blocks: list[tuple[int, str]] = field(default_factory=list)  # container, text

    def text_tokens(self) -> list[tuple[int, int]]:
        """For each block its token and that of the element around it. A paragraph, list or table is one token: a line
        or an entry that occurs on every page says little."""
        texts: dict[tuple[int, int], list[str]] = {}
        keys = [(i, k) if self.whole[i] < 0 else (self.whole[i], -1) for k, (i, _) in enumerate(self.blocks)]
        for key, (_, text) in zip(keys, self.blocks):
            texts.setdefault(key, []).append(text)
        made = {}
        for key, parts in texts.items():
            path = self.paths[key[0]]
            digest = hashlib.blake2b(" ".join(parts).encode("utf-8", "surrogatepass"), digest_size=8, salt=path.to_bytes(8, "big"))
            made[key] = int.from_bytes(digest.digest(), "big") >> 1, path
        return [made[key] for key in keys]

    def tokens(self) -> dict[tuple[int, int, int], int]:
        """(token, token of the element around it, whether it is text): how often it occurs."""
        found = Counter((path, self.paths[parent] if parent >= 0 else -1, 0) for path, parent in zip(self.paths, self.parents))
        found.update((token, around, 1) for token, around in self.text_tokens())
        return found


def _names_aside(names: list[str], words: frozenset[str]) -> bool:
    for name in names:
        parts = {x.lower() for x in _NAME_WORDS.findall(name)}
        if parts & words and parts <= words | OTHER_WORDS:
            return True
    return False


def parsed(source: str) -> Page:
    """Read a page of any quality: unclosed, misnested and unknown elements are all right."""
    page = Page()
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # element, container, aside, in an article
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            page.blocks.append((stack[-1][1], text))
        pieces.clear()

    at = 0
    while True:
        found = _MARKUP.search(source, at)
        text = source[at:found.start() if found else len(source)]
        if text and not stack[-1][2]:
            pieces.append(entities.unescape(text))
        if not found:
            end_block()
            return page
        at = found.end()
        closing, name, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            end_block()
        if name in UNREAD:
            if not closing and not rest.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
        elif closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif name in CONTAINERS:
            if stack[-1][0] == "p":  # paragraphs hold no other container
                stack.pop()
            for i in range(len(stack) - 1, 0, -1):
                if name not in CLOSES or stack[i][0] in CLOSES[name]:
                    break
                if stack[i][0] == name or name in ("td", "th") and stack[i][0] in ("td", "th"):
                    del stack[i:]
                    break
            _, parent, aside, in_article = stack[-1]
            names = [x for m in _NAMED.finditer(rest) for x in (m[2] or m[3] or m[4] or "").split()]
            named = name not in ("html", "body", "article", "main") and _names_aside(names, ASIDE_NAMES)
            if name not in ("html", "body", "article", "main"):
                aside |= (name in ASIDES or bool(_UNSEEN.search(rest)) or not in_article and (
                    named or name == "header" or _names_aside(names, HEADER_NAMES)))
            in_article |= name == "article"
            label = " ".join([name, *(x for n in names for x in _NAME_WORDS.findall(n))])
            page.parents.append(parent)
            page.doubtful.append(named and not aside)
            own = len(page.whole) if name in WHOLES else -1
            page.whole.append(page.whole[parent] if page.whole[parent] >= 0 else own)
            page.paths.append(zlib.crc32(label.encode(), page.paths[parent] & 0xFFFFFFFF)
                              | zlib.adler32(label.encode(), page.paths[parent] >> 32 & 0x7FFF) << 32 & 0x7FFFFFFF00000000)
            stack.append((name, len(page.parents) - 1, aside, in_article))


def host(url: str | None) -> str:
    """The host of a web address, in lower case; empty if there is none."""
    found = _HOST.match(url or "")
    return found[1].lower() if found else ""


def main_text(source: str | None, template: list[int]) -> str:
    """The page's text in the slots of a template, given by its tokens; without one, all text but asides."""
    page = parsed(source or "")
    known = set(template)
    taken = [True] * len(page.paths)
    for i, path in enumerate(page.paths[1:], 1):
        # A name alone removes nothing from an article: the template must have a place for it on most pages.
        taken[i] = taken[page.parents[i]] and not (page.doubtful[i] and path in known)
    return " ".join(text for (i, text), (token, _) in zip(page.blocks, page.text_tokens()) if taken[i] and token not in known)


def _nested(tokens: list[dict]) -> list[int]:
    """The tokens whose surrounding elements all belong to the template."""
    inside: dict[int, list[int]] = {}
    for x in tokens:
        inside.setdefault(x["around"], []).append(x["token"])
    found, left = [], [-1]
    while left:
        found += (more := inside.pop(left.pop(), []))
        left += more
    return found


def templates(pages: DataFrame) -> DataFrame:
    """host, template: the tokens of each host's template."""
    token = pa.list_(pa.struct([(k, pa.int64()) for k in ("token", "around", "is_text", "n")]))

    def run(batches):
        for batch in batches:
            hosts, texts, found = [], [], []
            for url, source in zip(*(c.to_pylist() for c in batch.columns)):
                page = parsed(source or "")
                hosts.append(host(url))
                letters = "".join(text for _, text in page.blocks).replace(" ", "")
                texts.append(hashlib.blake2b(letters.encode("utf-8", "surrogatepass"), digest_size=16).digest())
                found.append([{"token": t, "around": a, "is_text": x, "n": n} for (t, a, x), n in sorted(page.tokens().items())])
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(texts, pa.binary()), pa.array(found, token)],
                                             ["host", "page_text", "found"])

    found = pages.select("url", "html").mapInArrow(
        run, "host string, page_text binary, found array<struct<token: long, around: long, is_text: long, n: long>>")
    found = found.groupBy("host", "page_text").agg(F.min("found").alias("found"))  # one of each page's copies
    occurring = (found.select("host", "page_text", F.inline("found")).groupBy("host", "token", "around", "is_text").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page_text", "n")).alias("occurrences")))
    total = occurring.where("around = -1").select("host", F.col("pages").alias("host_pages"))
    classes = (occurring.where(F.col("pages") >= LEAST_PAGES).join(total, "host").where(2 * F.col("pages") >= F.col("host_pages"))
               .groupBy("host", "occurrences").agg(F.collect_list(F.struct("token", "around")).alias("tokens"), F.max("is_text").alias("has_text"))
               .where((F.size("tokens") >= LEAST_TOKENS) | (F.col("has_text") == 0)))  # a text alone is merely popular

    def nest(lists: pa.Array) -> pa.Array:
        return pa.array([_nested(x) for x in lists.to_pylist()], pa.list_(pa.int64()))

    # A host's template is no larger than two of its pages.
    tokens = classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))
    return tokens.select("host", F.arrow_udf(nest, "array<long>")("tokens").alias("template"))


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add `main_text` to pages (page_id, url, html): the article of each whole page; "" if it has none.

    Character references are decoded and white space becomes single spaces. Null html counts as empty, a null
    or odd url as one further host. Repeated rows come back repeated; a column named main_text is replaced.
    """
    spark = pages.sparkSession
    place = scratch_path(spark, "page-templates")
    templates(pages).write.parquet(place)  # a file's size is known, so Spark sends a small table to all tasks

    def run(source: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(x, t or []) for x, t in zip(source.to_pylist(), template.to_pylist())], pa.string())

    def hosts(urls: pa.Array) -> pa.Array:
        return pa.array([host(u) for u in urls.to_pylist()], pa.string())

    names = [F.col(f"page.`{c}`") for c in pages.columns if c != "main_text"]
    placed = (pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"))
              .withColumn("host", F.arrow_udf(hosts, "string")("page.url")))
    return (placed.join(spark.read.parquet(place), "host", "left")
            .select(*names, F.arrow_udf(run, "string")("page.html", "template").alias("main_text")))
