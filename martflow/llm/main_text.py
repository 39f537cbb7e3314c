"""The main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element gives a line, and menus,
adverts and the like, known by their elements and names, give empty ones.
Text lengths are summed over a window that slides along the lines.  Where the
sum surges from nothing a stretch of text begins, and where it dives to
nothing the stretch ends.  All text between the points of the main stretches
is kept, short lines included, and so are short stretches before and after them
in the same container, such as a heading above a share bar.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.sources import tables

WINDOW_LINES = 3
MIN_STRETCH_CHARS = 80

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+|[^>]*)(?:>|\Z)""",
    re.S,
)
# Elements without text for readers; what they hold is skipped.  A head holds only such elements, so it is not
# skipped itself: its end tag may be missing.
_SKIPPED = {"script", "style", "noscript", "template", "svg", "title", "iframe", "select", "button", "textarea", "object"}
# Elements that do not start a new line.
_INLINE = set("a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_ARTICLE = {"article", "main"}
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
# Words in the class, id or role of elements around the article.
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo sidebar menu nav navbar navigation breadcrumb breadcrumbs cookie"
    " cookies consent notice banner popup modal newsletter subscribe share sharing social related recommended comment"
    " comments disqus footer contentinfo complementary toolbar pagination pager login signup search".split()
)
_HEADER_NAMES = {"header", "masthead", "banner"}
_COMMENT_NAMES = {"comment", "comments", "disqus"}
# Names that only say what else a page has or lacks, such as no-sidebar.
_MODIFIER = re.compile(r"(?<![a-z0-9])(?:no|not|has|have|with|without|hide)[-_]\S*")
# An element beside the article: not at all, by its name only, or surely.  Layout wrappers can have such names too.
_INSIDE, _NAMED_ASIDE, _SURE_ASIDE = range(3)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    pages = tables.read_table(spark, root, "pages")
    return with_main_text(pages.select("page_id", "url", "html"))


@dataclass
class _Lines:
    """Lines of a page: text, length that counts, and the article each is in (0: none)."""

    texts: list[str] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    articles: list[int] = field(default_factory=list)
    elements: list[list[int]] = field(default_factory=list)  # first line and end of each, outer ones first
    wrapped: set[int] = field(default_factory=set)  # articles in an element named like an aside

    def add(self, text: str, length: int, article: int) -> None:
        self.texts.append(text)
        self.lengths.append(length)
        self.articles.append(article)

    def gap(self) -> None:
        for _ in range(WINDOW_LINES):
            self.add("", 0, 0)


def _aside(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element stands beside the article."""
    values = (_MODIFIER.sub("", "".join(filter(None, m.groups())).lower()) for m in _NAMES.finditer(attributes))
    names = {w for value in values for w in re.split(r"[^a-z0-9]+", value)}
    if name in _ARTICLE or name in ("body", "html"):
        return _SURE_ASIDE if names & {"comment", "comments"} and name == "article" else _INSIDE
    if name in _ASIDE or names & _COMMENT_NAMES or name == "header" and not in_article:
        return _SURE_ASIDE
    return _NAMED_ASIDE if names & _ASIDE_NAMES or not in_article and names & _HEADER_NAMES else _INSIDE


def _lines(page: str) -> _Lines:
    """Strip the markup of a page."""
    lines, parts = _Lines(), []
    open_elements: list[tuple[str, int, int, list[int]]] = []  # name, inside an aside, article, lines
    aside, article, articles, link_chars, in_link, at = _INSIDE, 0, 0, 0, False, 0

    def end_line() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not aside:
            lines.add(text, len(text) if article else max(0, len(text) - link_chars), article)
        parts.clear()
        link_chars = 0

    while at < len(page):
        tag = _TAG.search(page, at)
        piece = page[at : tag.start()] if tag else page[at:]
        parts.append(piece)
        link_chars += len(piece) * in_link
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), tag[1] == "/"
        if name in _SKIPPED:
            if not closing and not tag[0].endswith("/>"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "a":
            in_link = not closing
        if name in _INLINE and not (not closing and _NAMES.search(tag[3]) and _aside(name, tag[3], article > 0)):
            if not closing or all(name != o[0] for o in open_elements[-3:]):
                continue
        end_line()
        if name in _VOID or name in ("p", "li"):
            continue
        before = (aside, article)
        if closing:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == name:
                    _, aside, article, _ = open_elements[i]
                    for *_, held in open_elements[i:]:
                        held[1] = len(lines.texts)
                    del open_elements[i:]
                    break
        else:
            held = [len(lines.texts), len(page)]
            open_elements.append((name, aside, article, held))
            if name not in ("html", "body"):
                lines.elements.append(held)
            kind = _aside(name, tag[3], article > 0)
            if name in _ARTICLE and not article and not kind and aside != _SURE_ASIDE:
                articles += 1
                article = articles
                if aside:
                    lines.wrapped.add(article)
                aside = _INSIDE
            aside = max(aside, kind)
        if before != (aside, article):
            lines.gap()
    end_line()
    return lines


def _container(lines: _Lines, first: int, end: int) -> tuple[int, int]:
    """Lines of the innermost element that holds the given ones and more text.

    The page itself counts only for text directly in it or in an element of one line.
    """
    texts = np.cumsum([0] + [length > 0 for length in lines.lengths])
    held = 0
    for a, b in reversed(lines.elements):
        b = min(b, len(lines.texts))
        if a <= first and end <= b:
            held = held or int(texts[b] - texts[a])
            if texts[b] - texts[a] > texts[end] - texts[first]:
                return a, b
    return (first, end) if held > 1 else (0, len(lines.texts))


def main_text(page: str | None) -> str:
    """The main text of one page, its lines joined by spaces; empty if it has none."""
    lines = _lines(page or "")
    lengths = np.array(lines.lengths + [0] * WINDOW_LINES)
    blocks = np.convolve(lengths, np.ones(WINDOW_LINES, int))[WINDOW_LINES - 1 :] > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], blocks, [False])).astype(int)))
    stretches = []
    for surge, dive in edges.reshape(-1, 2).tolist():
        inside = np.flatnonzero(lengths[surge:dive]) + surge
        stretches.append((int(inside[0]), int(inside[-1]) + 1, int(lengths[surge:dive].sum())))
    if not stretches:
        return ""
    totals = Counter()
    for first, _, length in stretches:
        totals[lines.articles[first]] += length

    def rank(stretch: tuple[int, int, int]) -> tuple[bool, int, int]:
        # A wrapped article may be a teaser, so it has to hold more than the text outside articles.
        article = lines.articles[stretch[0]]
        sure = article > 0 and article not in lines.wrapped
        return sure, 0 if sure else totals[article], stretch[2]

    first, _, most = max(stretches, key=rank)
    article = lines.articles[first]
    if article:
        kept = [(a, b) for a, b, _ in stretches if lines.articles[a] == article]
    else:
        stretches = [s for s in stretches if not lines.articles[s[0]]]
        main = [i for i, s in enumerate(stretches) if s[2] >= min(MIN_STRETCH_CHARS, most)]
        before, _ = _container(lines, *stretches[main[0]][:2])
        _, after = _container(lines, *stretches[main[-1]][:2])
        kept = [
            (a, b)
            for i, (a, b, length) in enumerate(stretches)
            if main[0] <= i <= main[-1]
            or before <= a and b <= after and 2 * length >= sum(map(len, lines.texts[a:b]))
        ]
    return " ".join(text for a, b in kept for text in lines.texts[a:b] if text)


def with_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """All columns but the HTML, with ``text`` and ``n_chars`` (its characters) of every whole page.

    Null and empty pages have an empty text.  Columns already named ``text``
    or ``n_chars`` are replaced.
    """
    others = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    rows = pages.select(*others, F.col(html_column).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page) for page in part.column(len(others)).to_pylist()]
                columns = [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, "text", "n_chars"])

    return rows.mapInArrow(
        extract, T.StructType([*rows.schema[: len(others)], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    )
