"""Hand-written pages, whose layouts no training page has, give their whole article."""

from __future__ import annotations

import pytest

from docfold.llm import html_extract

PAGES = {
    "<body><h1>Title</h1><p>First words of it.</p><p>Second part here.</p></body>": ["Title", "First words of it.", "Second part here."],
    "<h1>Title</h1><p>First words of it.</p><p>Second part here.</p>": ["Title", "First words of it.", "Second part here."],
    "<article><p>one <svg/> two</p><svg width=3 /><p>three <svg><text>no</text></svg></p></article>": ["one two", "three"],
    "<article><title-bar>bar</title-bar><p>one</p></article>": ["bar", "one"],
    "<article><p title=it's>one</p><p>it's two</p></article>": ["one", "it's two"],
    "<article><p data-x='a > b' title=\"x>y\">one</p><p class=\"open>two</p></article>": ["one", "two"],
    "<html><body><nav><a href=x>Home</a></nav><h1>Title</h1><p>Some words of an article.</p><div class=sidebar><p>aside</p></div>"
    "<p>More of it.</p><footer>imprint</footer></body></html>": ["Title", "Some words of an article.", "More of it."],
    "<body><div class=container><h1>Title</h1><p>Some words of it.</p></div><footer><p>imprint</p></footer></body>": ["Title", "Some words of it."],
}


@pytest.fixture(scope="module")
def weights():
    return html_extract.fit(html_extract.labelled_pages())


@pytest.mark.parametrize("page", PAGES)
def test_whole_article(weights, page):
    assert html_extract.main_text(page, weights).split("\n\n") == PAGES[page]
