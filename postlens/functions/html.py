"""Vectorised Python helpers for HTML, the only per-row Python in the library.

Both are Arrow-batched pandas UDFs over the standard library:

* ``unescape_html`` decodes character references once, as HTML5 defines them
  (named references including the legacy ones without a semicolon, numeric
  references, replacement of invalid code points). The JVM has no decoder with
  those rules, and the table of named references has over two thousand entries.
* ``lead_headline`` finds a page's lead headline with ``html.parser``, which
  tolerates unclosed void elements such as ``<br>``.
"""

from __future__ import annotations

import html
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from postlens.functions.text import col_of

# Ship this module's code to the Python workers with the UDFs themselves, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def _unescape(texts: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else html.unescape(t) for t in texts], dtype=object)


def unescape_html(text: Column | str) -> Column:
    """Decode HTML character references in ``text`` exactly once.

    Only texts that contain '&' are shipped to Python; the others pass through
    unchanged (and NULL stays NULL), so most rows cross the Arrow boundary as a
    NULL slot only.
    """
    c = col_of(text)
    return F.coalesce(_unescape(F.when(F.instr(c, "&") > 0, c)), c)


# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "source", "track", "wbr",
})


class _LeadHeadline(HTMLParser):
    """Finds the first text node that is a direct child of a heading element
    inside the first container element carrying a given class."""

    def __init__(self, container_tag: str, container_class: str, heading_tag: str):
        super().__init__(convert_charrefs=True)
        self.container_tag = container_tag
        self.container_class = container_class
        self.heading_tag = heading_tag
        self.stack: list[str] = []
        self.container_depth: int | None = None
        self.container_seen = False
        self.pieces: list[str] = []  # of the headline; the parser splits text at a lone '<'
        self.done = False

    @property
    def headline(self) -> str | None:
        return "".join(self.pieces) if self.pieces else None

    def _markup(self) -> None:
        """A text node ends at the next tag or comment."""
        self.done = self.done or bool(self.pieces)

    def handle_comment(self, data):
        self._markup()

    def handle_starttag(self, tag, attrs):
        self._markup()
        if self.done:
            return
        if (not self.container_seen and tag == self.container_tag
                and self.container_class in (dict(attrs).get("class") or "").split()):
            self.container_seen = True
            self.container_depth = len(self.stack)
        if tag not in VOID_ELEMENTS:
            self.stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # in HTML, the slash of <div/> closes nothing

    def handle_endtag(self, tag):
        self._markup()
        if self.done or tag not in self.stack:
            return
        while self.stack:
            if self.stack.pop() == tag:
                break
        if self.container_depth is not None and len(self.stack) <= self.container_depth:
            # The container closed without a headline; a later one is not used.
            self.done = True

    def handle_data(self, data):
        if self.done or self.container_depth is None:
            return
        if self.stack and self.stack[-1] == self.heading_tag and len(self.stack) > self.container_depth + 1:
            self.pieces.append(data)


def find_lead_headline(page: str | None, container_tag: str = "div",
                       container_class: str = "carouselTeaser", heading_tag: str = "h2") -> str | None:
    """Headline text of one page, or None (also usable outside Spark)."""
    if page is None:
        return None
    parser = _LeadHeadline(container_tag, container_class, heading_tag)
    parser.feed(page)
    parser.close()
    return parser.headline


def lead_headline(page: Column | str, container_tag: str = "div",
                  container_class: str = "carouselTeaser", heading_tag: str = "h2") -> Column:
    """Lead headline of an HTML page: the first text node directly inside a
    ``heading_tag`` element within the first ``container_tag`` element whose
    class list holds ``container_class``; NULL when there is none."""

    @pandas_udf(StringType())
    def headlines(pages: pd.Series) -> pd.Series:
        return pd.Series([find_lead_headline(p, container_tag, container_class, heading_tag)
                          for p in pages], dtype=object)

    # Marked non-deterministic only so that Catalyst evaluates it once per row
    # instead of copying it into every filter pushed below it.
    return headlines.asNondeterministic()(col_of(page))
