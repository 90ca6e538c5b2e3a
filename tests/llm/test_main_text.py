"""Articles among asides. All pages are made up for the tests."""

import pytest

from wordmill.llm.main_text import extract_main_text, main_text

ARTICLE = "<p>An article of some words.</p>"
TEXT = "An article of some words."


@pytest.mark.parametrize(("html", "text"), [
    (f'<body><div class="post share-price">{ARTICLE}</div></body>', TEXT),
    (f'<body><div class="header">{ARTICLE}</div></body>', TEXT),
    (f'<article>{ARTICLE}<section class="related-work"><p>Others did it.</p></section></article>', f"{TEXT}\nOthers did it."),
    (f'<body>{ARTICLE}<div class="related-articles"><p>One more.</p></div></body>', TEXT),
    (f'<body>{ARTICLE}<div class="share-prices-today"><a href="/a">A</a> <a href="/b">B</a></div></body>', TEXT),
    (f'<body>{ARTICLE}<div class="siteFooter">The paper</div><div id="comments"><p>first!</p></div></body>', TEXT),
    ('<p>x <span class="ad">buy <span>it</span> now</span> y <ins class="adsbygoogle">z</ins>w.</p>', "x y w."),
    ("<p>Press <button>Go</button> or <select><option>1<option>2</select> wait.</p>", "Press or wait."),
    ('<p>one <span class="ad">never closed</p><p>two</p>', "one\ntwo"),
    ('<div class="ad">buy</div><article></article>', ""),
    ('<div class="ad-free has-sidebar">text</div>', "text"),
])
def test_what_is_set_aside(html, text):
    assert main_text(html)[0] == text


@pytest.mark.parametrize("html", ["<div>" * 100_000 + "deep", "<div>" * 100_000 + "</p>" * 100_000 + "deep",
                                  "<div class='x share-y'>" * 100_000 + "deep", "<b><span class=box><div>" * 50_000 + "deep"])
def test_deep_nesting(html):
    text, path = main_text(html)
    assert text == "deep" and main_text(html, path) == (text, path)


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string, host string, path string")
    assert extract_main_text(empty).collect() == []
