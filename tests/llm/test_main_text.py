"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.main_text import extract_main_text, with_main_text
from starloom.llm.queries import page_texts
from tests.llm.corpus import (
    assert_columns_preserved,
    row_counter,
    create_documents_df,
    edge_case_rows,
    read_stored_rows,
)

GOOD = " ".join(
    ["The potter was at the wheel for most of the day, and it was a good one."] * 3
)
NEAR_GOOD = "The kiln is fired on the first of the month, and it takes a day to cool."
KEYWORDS = (
    "mugs bowls plates vases teapots jugs tiles planters lamps buttons beads " * 3
)
NAV_LINKS = "<div><a href='/'>Home</a> | <a href='/shop'>Shop</a> | <a href='/about'>About</a></div>"
HTML_FRAGMENTS = [" ", *"< > </ <![ <!-- <? & &# ; p li a href= td article ' x".split()]

PAGE_CASES = {
    "short blocks follow good neighbours": (
        f"{NAV_LINKS}<div><p>{GOOD}</div><div><p>Yes.</div><div><p>{GOOD}</div>{NAV_LINKS}",
        f"{GOOD} Yes. {GOOD}",
    ),
    "ambiguous blocks follow bad neighbours": (
        f"<div><p>{GOOD}</div>{NAV_LINKS}<p>Log in<p>{NEAR_GOOD}<p>{KEYWORDS}{NAV_LINKS}",
        GOOD,
    ),
    "between both, headings, siblings and nearly good blocks stay": (
        f"{NAV_LINKS}<div>Sale!</div><h2>Clay</h2><div><p>{GOOD}<p>End.</div><div>{NEAR_GOOD}</div>"
        f"<div>{KEYWORDS}</div><div>© 2025 The Shop</div>",
        f"Clay {GOOD} End. {NEAR_GOOD}",
    ),
    "the frame goes however well it reads": (
        f"<title>T</title><header>{GOOD}</header><nav>{GOOD}</nav><div id=cookieNotice>{GOOD}</div>"
        f"<div class='page has-sidebar'><p>{NEAR_GOOD}</p></div><aside><article>{GOOD}</article>"
        f"</aside><form><p>{GOOD}</form><ol class=comment-list><li>{GOOD}</ol><p hidden>{GOOD}"
        f"<div role=banner>{GOOD}</div><footer>{GOOD}",
        NEAR_GOOD,
    ),
    "an article is kept whole but for adverts and links": (
        f"<p>{GOOD}<article><header><h1>Clay</h1></header><p>{KEYWORDS}<div class=ad>Buy</div>"
        f"<ul><li>One<li class=promo>Buy<li>Two</ul>{NAV_LINKS}<p>End</article><p>After",
        f"Clay {KEYWORDS}One Two End",
    ),
    "a form may wrap the article": (
        "<form>Find<main><h1>Clay</h1>Wet.</main></form>",
        "Clay Wet.",
    ),
    "a teaser is not the article": (
        f"<div><p>{GOOD}</div>{NAV_LINKS}<article>Next</article>",
        GOOD,
    ),
    "references, white space and inline markup": (
        "<article><p> caf&eacute;\n&amp;&#x20;t<b>e</b>a&nbsp;&lt;p&gt;<br>a < b<!-- <p>no --></p>"
        "<script>'</p>'</script><style>p{}</style><table><tr><td>1<td>2</table>",
        "café & tea <p> a < b 1 2",
    ),
    "plain text": ("Hello", "Hello"),
    "only links": (NAV_LINKS, ""),
    "deep nesting": ("<div><b>" * 50_000 + GOOD + "</i>" * 50_000, GOOD),
}


@pytest.mark.parametrize("page, expected", PAGE_CASES.values(), ids=PAGE_CASES)
def test_extract_main_text(page, expected):
    assert extract_main_text(page) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_query_extracts_articles_from_realistic_pages(spark, medium):
    expected = Counter()
    for page_id, url, page in read_stored_rows(
        medium, "pages", "page_id", "url", "html"
    ):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    assert row_counter(page_texts(spark, medium)) == expected


def test_query_returns_text_for_every_page(spark, corpus):
    result_df = page_texts(spark, corpus).filter("n_chars = length(text)")
    pages = read_stored_rows(corpus, "pages", "page_id", "url")
    assert row_counter(result_df, "page_id", "url") == Counter(pages)


def test_preserves_other_columns(spark):
    pages_df = create_documents_df(spark, edge_case_rows()).selectExpr(
        "*", "text AS html"
    )
    assert_columns_preserved(with_main_text(pages_df))
