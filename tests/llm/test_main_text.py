"""Made-up pages of several layouts with known main texts."""

import time

import pytest

from martflow.llm.main_text import main_text, with_main_text

LONG = "This is a sentence of the story that goes on for a while so that it counts as text."
PAGES = {
    "semantic": (
        f"<html><head><title>T</title><script>var t='</p>';</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
        f"<div class='ad'>Buy {LONG}</div><article><header><h1>Head</h1></header><p>Ti.<p><b>A &amp; B<br>{LONG}</p>"
        f"<div class=\"ad-box\">{LONG}</div><ul><li><a href=x>One</a><li><a>Two</a><li><a>Three</a><li><a>Four</a></ul>"
        f"<aside>More</aside><p>End&nbsp;now</p><section id=comments><p>Nice {LONG}</p></section></article><footer>&copy;</footer>",
        f"Head Ti. A & B {LONG} One Two Three Four End now",
    ),
    "plain divs": (
        f"<div id='menu'>Home</div><div><a href=1>First link</a></div><div><a href=2>Second link</a></div><div><a>Third</a></div>"
        f"<div class=body><div>Title</div><div>{LONG}</div><div class='share social'>Share</div><div>{LONG}</div></div><form>Name <input></form>"
        f"<div class='cookie-notice'>{LONG}</div>",
        f"Title {LONG} {LONG}",
    ),
    "comment articles": (f"<main><p>{LONG}</p></main><article class='comment'>{LONG} {LONG}</article>", LONG),
    "words across inline tags": (f"<article>a<b>b</b>c <i>d</i>\n\te&lt;f 1 < 2 {LONG}<!-- x > y --></article>", f"abc d e<f 1 < 2 {LONG}"),
    "article in a layout wrapper": (
        f"<div class='content sidebar-right'><article><p>{LONG}</p><div class='ad'>Buy</div><p>End</p></article><div class='sidebar'>{LONG}</div></div>",
        f"{LONG} End",
    ),
    "names of what a page has or lacks": (
        f"<div class='content no-sidebar'><div class='page--has-left-sidebar'><p>{LONG}</p></div></div><div class='no-print ad'>{LONG}</div>", LONG,
    ),
    "teasers and comments in articles": (
        f"<div><p>{LONG} {LONG}</p></div><div class='related'><article>{LONG}</article></div><div id='comments'><article>{LONG * 3}</article></div>",
        f"{LONG} {LONG}",
    ),
    "teaser inside the article": (f"<article>{LONG}<div class='related'><article>{LONG * 2}</article></div>End</article>", f"{LONG} End"),
    "head without an end": (f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style><body><p>{LONG}</p></body></html>", LONG),
    "head without an end or a body": (f"<head><title>T</title><link rel=icon href=x><article><p>{LONG}</article>", LONG),
    "short ends beside bars": (
        f"<div>Slogan</div><div class='ad'>Buy</div><div class='body'><h1>Title</h1><div class='share'>Share</div><p>{LONG}</p><p>{LONG}</p>"
        f"<div class='ad'>Buy</div><p>The end.</p><div class='ad'>Buy</div><p><a>One</a> | <a>Two</a></p></div><div class='ad'>Buy</div><div>Imprint</div>",
        f"Title {LONG} {LONG} The end.",
    ),
    "short ends around a text element": (
        f"<body><div id='post'><div><h1>Title</h1></div><div class='share'>Share</div><div><p>{LONG}</p><p>{LONG}</p></div><div class='ad'>Buy</div>The end.</div>",
        f"Title {LONG} {LONG} The end.",
    ),
    "short ends in the body": (
        f"<body><h1>Title</h1><div class='share'>Share</div><p>{LONG}</p><p>{LONG}</p><div class='ad'>Buy</div><p>The end.</p></body>",
        f"Title {LONG} {LONG} The end.",
    ),
    "short texts only": ("<div><h1>Title</h1><div class='share'>Share</div><p>A short text.</p></div>", "Title A short text."),
    "cut off": (f"<article><p>{LONG}</p><p>tail</p><div class='x", f"{LONG} tail"),
    "no markup": ("just\n text", "just text"),
    "empty article": ("<nav>Menu</nav><article></article>", ""),
    "null": (None, ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_known_pages(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_long_and_broken_pages_take_linear_time():
    started = time.time()
    for page in ("<" * 300_000, "<a b='" * 100_000, "<div>" * 100_000 + "x", "<!--" * 200_000, "<p>x" * 200_000, "<script>" * 100_000, "x" * 10**7):
        main_text(page)
    assert time.time() - started < 60


def test_every_row_and_column_stays(documents_of):
    rows = [(1, "u", PAGES["cut off"][0], "old"), (1, None, None, None), (None, "v", "", "old")]
    pages = documents_of(rows, "page_id long, url string, html string, text string")
    got = {tuple(r) for r in with_main_text(pages).collect()}
    assert got == {(1, "u", f"{LONG} tail", len(LONG) + 5), (1, None, "", 0), (None, "v", "", 0)}
    assert with_main_text(documents_of([], "page_id long, html string")).count() == 0
