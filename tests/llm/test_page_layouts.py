"""Main text of pages with common layouts. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from innsight.llm import page_text

LAYOUTS = {
    "header in the article's container": (
        "<header>Site</header><div class=post><header><h1>Title</h1></header><p>Body text.</p></div>", "Title\nBody text."),
    "extras on lists and paragraphs": (
        "<article><p>Body.</p><ul class='social share'><li>Tweet</ul><p class=advert>Buy<p>More.</p><p class=newsletter>Sign up</p>"
        "<ol class=comments><li>Nice<li>Bad</ol><ul><li>one<li class=ad>x<li>two</ul></article>", "Body.\nMore.\none\ntwo"),
    "button in a sentence": ("<article><p>Some <button type=button>Copy</button> text</p></article>", "Some text"),
    "parts of the article named like extras": (
        "<article><p>Body.</p><section class=related-work><p>Work.</p></section><div class=search-results-table><p>Rows</p></div>"
        "<div class=related-posts>Other</div><div class=search-form>Find</div></article>", "Body.\nWork.\nRows"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(spark, layout):
    page, want = LAYOUTS[layout]
    rows = [(k, f"http://h.example/{k}", f"<html><body>{page}</body></html>") for k in (1, 2, 2)]  # one row twice
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, want), (2, want), (2, want)]


def test_no_pages(spark):
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
