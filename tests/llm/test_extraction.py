"""Tests for main-content extraction from HTML. All pages are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.extraction import (
    compute_cluster_threshold,
    extract_text,
    gaussian_smoothing,
    extract_main_text,
)
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import to_multiset, frame

RANDOM = Random(10)
TEXT_BLOCKS = [
    "A title",
    generate_text(RANDOM, 9),
    "Short.",
    generate_text(RANDOM, 14),
    generate_text(RANDOM, 6),
    "The end.",
]
TITLE = f"<h1>{TEXT_BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in TEXT_BLOCKS[1:])
ARTICLE_HTML = TITLE + BODY
LONG_PARAGRAPH_HTML = f"<p>{generate_text(RANDOM, 90)}</p>"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{generate_text(RANDOM, 12)}</p></div>" for n in range(5)
)

PAGE_LAYOUTS = {
    "semantic": f"""<header><p>The Daily Example</p></header><nav>{NAV_LINKS_HTML}</nav>
        <main><article>{ARTICLE_HTML}<footer>Filed under tests</footer></article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main>
        <aside><p>{generate_text(RANDOM, 20)}</p></aside><footer>All rights reserved</footer>""",
    "named": f"""<div class="cookie-notice">{generate_text(RANDOM, 4)}</div><div id="topMenu">{NAV_LINKS_HTML}</div>
        <div class="page has-sidebar"><div class="post">{ARTICLE_HTML}<div class="ad">Buy now</div></div>
        <div class="sidebar">{generate_text(RANDOM, 9)}</div></div><div class="comment-list">{COMMENTS_HTML}</div>
        <form><label>Your address</label><input><button>Send</button></form>""",
    "unnamed": f"""<div>{NAV_LINKS_HTML}</div><div>Two pairs of boots for the price of one</div>
        <div>{ARTICLE_HTML}<p><a href="/next">Next story</a></p></div><div>{NAV_LINKS_HTML}</div>
        <div><span>Example Ltd.</span> <a href="/legal">Legal</a></div>""",
    "unnamed comments": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>",
    "table": f"""<table><tr><td>Welcome<td>Today<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}
        <tr><td>Example Ltd.</table>""",
    "all in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}</main></form>",
    "misnamed frame": f"""<form><div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div>
        <div class="sidebar">{generate_text(RANDOM, 20)}</div></div></form>""",
    "bare": ARTICLE_HTML,
    "title beside": f"<div>{NAV_LINKS_HTML}</div><div><div>{TITLE}</div><div>{BODY}</div></div>",
    "title above": f"<nav>{NAV_LINKS_HTML}</nav><main>{TITLE}<div>{BODY}</div></main>",
    "title in a header": f"<div><header>{TITLE}</header><div>{BODY}</div></div>",
    "title in a named header": f'<div><div class="entry-header">{TITLE}</div>{BODY}</div>',
    "site title": f"<header><h1>Example</h1></header><div><h2>{TEXT_BLOCKS[0]}</h2>{BODY}</div>",
    "longer comments": f"<div>{ARTICLE_HTML}</div><div><div>{LONG_PARAGRAPH_HTML}</div><div>{LONG_PARAGRAPH_HTML}</div></div>",
    "comments as articles": f"<main><article>{ARTICLE_HTML}</article><article>{LONG_PARAGRAPH_HTML * 9}</article>",
    "nested comments": f"<article>{ARTICLE_HTML}<section><article>{LONG_PARAGRAPH_HTML}</article></section></article>",
    "headed comments": f"<article>{ARTICLE_HTML}<h3>2 Comments</h3>{LONG_PARAGRAPH_HTML}{LONG_PARAGRAPH_HTML}</article>",
    "counted comments": f"<article>{TITLE}<h5>2 Comments</h5>{BODY}<h3>2 Comments</h3>{LONG_PARAGRAPH_HTML}",
    "unnamed sidebar": f"<div><div>{ARTICLE_HTML}</div><div><h3>About</h3>{LONG_PARAGRAPH_HTML}{NAV_LINKS_HTML}</div></div>",
    "unnamed notice": f"<div>{LONG_PARAGRAPH_HTML}<button>Agree</button></div><div>{ARTICLE_HTML}</div>",
    "unknown names": f'<div class="c1">{ARTICLE_HTML}</div><div class="c2">{LONG_PARAGRAPH_HTML}</div>',
    "misnamed article": f'<article class="post social-news">{ARTICLE_HTML}</article>',
    "wrapped article": f"<article>{TITLE}<article>{BODY}</article></article>",
    "closing table": f"<div>{ARTICLE_HTML.replace('<p>The end.</p>', '<table><tr><td>The end.')}</div>",
    "sections": f"<section>{ARTICLE_HTML.replace(TEXT_BLOCKS[3], f'{TEXT_BLOCKS[3]}</section><section>')}",
    "frame named after its menu": f'<div class="nav-fixed"><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>',
    "frame named after adverts": f"""<div id="ad-skin"><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}
        <p class="ad">Buy now</p></article></div><footer>Example</footer>""",
    "frame in a frame": f"""<form><div class="page sticky-header"><nav>{NAV_LINKS_HTML}</nav>
        <div><h2>{TEXT_BLOCKS[0]}</h2>{BODY}</div></div></form>""",
    "unclosed menu": f"<nav>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article>",
    "unclosed header": f"<header><p>Site</p><div>{ARTICLE_HTML}</div>",
    "anchored heading": ARTICLE_HTML.replace(
        "<p>Short.</p>", '<h2 id="social-life">Short.</h2>'
    ),
    "described article": f'<div aria-label="Our share of the votes">{ARTICLE_HTML}</div>',
}
BOILERPLATE_SNIPPETS = {
    "comment by property": f'<div itemprop="comment" itemscope>{LONG_PARAGRAPH_HTML}</div>',
    "comment by type": f'<div itemscope itemtype="https://schema.org/Comment">{LONG_PARAGRAPH_HTML}</div>',
    "comment list": f'<ol class="commentlist"><li>{LONG_PARAGRAPH_HTML}</ol>',
    "advert for screen readers": f'<div aria-label="Advertisement">{LONG_PARAGRAPH_HTML}</div>',
    "advert slot": f'<div data-ad-slot="7">{LONG_PARAGRAPH_HTML}</div>',
    "labelled advert": f"<div><small>Advertisement</small>{LONG_PARAGRAPH_HTML}</div>",
    "label alone": "<p>Publicité</p>",
    "advert in German": f'<div class="werbung">{LONG_PARAGRAPH_HTML}</div>',
    "alert": f'<div role="alertdialog">{LONG_PARAGRAPH_HTML}</div>',
}
HTML_FRAGMENTS = """<p> </p> <div> </div> <article> </body> <nav> <a <![ <!-- --> <script> & &# ; é <br/>
    <h1> </h1> <h2> </h2> Comments <header> <form> <main> <table> <td>"""


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = (
        "<head><title>Site</title><style>p{}</style><script>a='</p><p>'</script></head>"
    )
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html>{head}<body>{PAGE_LAYOUTS[layout]}"
        ).split("\n")
        == TEXT_BLOCKS
    )


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize("insert", BOILERPLATE_SNIPPETS)
def test_removes_boilerplate_inside_article(insert, container):
    html = ARTICLE_HTML.replace("<p>Short.", f"{BOILERPLATE_SNIPPETS[insert]}<p>Short.")
    assert (
        extract_main_text(f"<{container}>{html}</{container}>").split("\n")
        == TEXT_BLOCKS
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<div class="cookie-notice"><h2>Cookies</h2>{BODY}</div>', ""),
        (f'<form><div class="comments"><h2>Letters</h2>{BODY}</div></form>', ""),
        (f"<header>{ARTICLE_HTML}</header><footer><h2>About</h2>{BODY}</footer>", ""),
        (f"<footer>{BODY}</footer>", ""),
        (f"<p>No.</p><footer><h2>About</h2>{BODY}</footer>", "No."),
    ],
    ids=["notice", "framed comments", "header and footer", "no heading", "tiny text"],
)
def test_long_boilerplate_is_not_treated_as_page_wrapper(page, text):
    assert extract_main_text(page) == text


def test_extracts_article_split_across_containers():
    paragraphs = [generate_text(RANDOM, count) for count in (12, 1, 9)]
    page = f"<div>{NAV_LINKS_HTML}</div><div>" + "".join(
        f"<div><p>{paragraph}</div>" for paragraph in paragraphs
    )
    assert extract_main_text(page).split("\n") == paragraphs


def test_normalizes_entities_whitespace_and_inline_markup():
    page = """<article><header><h1> Fish &amp;\n chips </h1></header>
        <p>Sal<b>t</b>&nbsp;and <a href="/v">vinegar</a>&#33;<span hidden>no</span> &lt;p&gt;
        <span class="share">Share</span><br>Second <!-- <p> --> line<p class="ad">Buy<p>Last"""
    assert (
        extract_main_text(page)
        == "Fish & chips\nSalt and vinegar! <p>\nSecond line\nLast"
    )


def test_keeps_single_links_and_removes_link_lists():
    page = f"""<article><h1><a href="/a">Title</a></h1><p>{TEXT_BLOCKS[1]}<p><a href="/b">Source</a>
        <p>{TEXT_BLOCKS[3]}{NAV_LINKS_HTML}</article>"""
    assert extract_main_text(page).split("\n") == [
        "Title",
        TEXT_BLOCKS[1],
        "Source",
        TEXT_BLOCKS[3],
    ]


def test_prefers_short_article_element_over_longer_surrounding_text():
    page = "<div>Two pairs of boots for the price of one</div><article><h1>No.</h1><p>No.</article>"
    assert extract_main_text(page) == "No.\nNo."


def test_smoothing_and_clustering():
    smoothed = gaussian_smoothing(np.array([0, 0, 0, 0, 9, 0, 0, 0, 0.0]), 1)
    assert smoothed.sum() == pytest.approx(9) and smoothed[3] / smoothed[
        4
    ] == pytest.approx(np.exp(-0.5))
    assert compute_cluster_threshold(np.array([0, 1, 0, 8, 6, 10, 4, 1.0])) == 3.5


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS.split()) | st.text(max_size=3)).map("".join)
)
def test_malformed_html_produces_normalized_lines(html):
    text = extract_main_text(html)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize("opening", ["<a ", "<!--", "</", "<?", "<![", '<a b="'])
def test_drops_unterminated_markup(opening):
    assert (
        extract_main_text("<p>Fish &amp; chips" + opening * 200_000) == "Fish & chips"
    )


def test_edge_case_pages(spark):
    paragraphs = [generate_text(RANDOM, 3) for _ in range(4_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (None, "plain"),
        (None, "plain"),
    ]
    rows += [
        (4, "<div>" * 20_000 + "deep"),
        (5, "<p>".join(paragraphs)),
        (6, "&#" + "9" * 5_000 + ";"),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, {"page_id": "bigint", "html": "string"}, rows)
    )
    texts = ["", "", "", "plain", "plain", "deep", "\n".join(paragraphs), "�"]
    expected = [(page_id, text) for (page_id, _), text in zip(rows, texts)]
    assert to_multiset(extract_text(pages_df).select("page_id", "text")) == to_multiset(
        expected
    )
    assert extract_text(pages_df.limit(0)).isEmpty()
