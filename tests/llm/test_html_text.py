"""The main text of pages made up for the tests, and of stored pages against their article elements."""

from __future__ import annotations

import html
import re

import pytest

from skyband.llm import queries
from skyband.llm.html_text import extract_main_text, main_text

LONG = "A long paragraph with plenty of words in it, so that it stands out from menus &amp; forms."
CLEAN = LONG.replace("&amp;", "&")


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("no tags &lt;at all&gt;", "no tags <at all>"),
    ("<p> a\n b<br>c &nbsp; d<p>e", "a b c d\ne"),
    ("<script>var t='<p>x</p>'", ""),
    (f"<body class='has-sidebar'><nav><p>{LONG}</p></nav><article><header class=header><h1>T</h1></header><p>{LONG}<p>b</article>",
     f"T\n{CLEAN}\nb"),
    (f"<form><main><p>{LONG}</p></main><p>{LONG}</p></form>", CLEAN),
    (f"<div class='cookie-notice'>{LONG}</div><div><h1>T</h1><div><p>{LONG}</p><p>b <span class=ad>c <span>d</span> e</span> f</p></div></div>"
     f"<section id=comments><article><p>{LONG}</p></article></section>", f"T\n{CLEAN}\nb f"),
    (f"<div><p>{LONG}</p></div><ul><li><a href=x>Home</a><li><a href=x>News</a></ul>", CLEAN),
    ("<article><table><tr><td>1<td>2<tr><td>3</table><p>x</article></div></p>", "1\n2\n3\nx"),
    ("<![if x]><p>a<![endif]></article></nav>", "a"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_odd_pages(spark):
    pages = [None, "", "<div>" * 20_000 + "deep", "<p>" + "word " * 100_000, "</div>" * 50_000, "<b>" * 50_000 + "x"]
    rows = [(i, None, p, "text", 3) for i, p in enumerate(pages)] + [(None, "u", "<p>a", "", 0), (1, None, "", "", 0)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = extract_main_text(df).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert {r.page_id: r.n_chars for r in got} == {0: 0, 1: 0, 2: 4, 3: 499_999, 4: 0, 5: 1, None: 1}
    assert extract_main_text(df.limit(0)).collect() == []


def test_stored_pages(spark, sf001, odd):
    """The stored pages mark their text with an article element; the operator finds it whole."""
    for folder in (sf001, odd):
        source = sorted((r.page_id, r.html or "") for r in spark.read.parquet(f"{folder}/pages.parquet").collect())
        got = sorted((r.page_id, r.text) for r in queries.page_texts(spark, folder).collect())
        assert len(got) == len(source)
        for (_, page), (_, text) in zip(source, got):
            article = page.partition("<article>")[2].partition("</article>")[0].replace("<b>", "").replace("<br>", " ")
            blocks = [" ".join(html.unescape(b).split()) for b in re.split("</?(?:p|h1)>", article)]
            assert text == "\n".join(b for b in blocks if b)
