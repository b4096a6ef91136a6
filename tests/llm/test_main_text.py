"""Page texts of common layouts that name lists or missing end tags could lose."""

from __future__ import annotations

import time
from html.parser import HTMLParser

import pytest

from fuelyard.llm.main_text import main_text, page_texts

LONG = "The ship that left the harbour in the morning was on its way to the island, and it is said that all of the crew were well."
MORE = "It was not until the evening that the captain of the ship had a look at the map that he had been given by the owner."
RUSSIAN = "Корабль, который утром вышел из гавани, направлялся к острову, и говорят, что вся команда чувствовала себя хорошо."
NAV = "<nav><ul><li><a href=/>Home</a></li></ul></nav>"


@pytest.mark.parametrize("opening", ['<div class="content-sidebar-wrap">', '<div class="site header-fixed">', '<div class="post has-sidebar">', '<div id="header" style="overflow:hidden">'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_container_of_the_article_is_kept_whatever_its_name(opening, tag):
    page = f"<body>{NAV}{opening}<{tag}><h1>Title</h1><p>{LONG}</p><p>{MORE}</p></{tag}></div><footer>Imprint</footer>"
    assert main_text(page) == f"Title\n{LONG}\n{MORE}"


@pytest.mark.parametrize("page", [
    f"<ul><li class=promo>Buy now<li>{LONG}<li>{MORE}</ul>",
    f"<table><tr><td class=ad>Buy now<td>{LONG}<tr><td>{MORE}</table>",
    f"<p class=ad>Buy now<p>{LONG}<div>{MORE}</div>",
    f"<dl><dt class=promo>Buy now<dd>{LONG}<dd>{MORE}</dl>",
])
def test_a_missing_end_tag_drops_only_its_own_element(page):
    assert main_text(f"<article>{page}</article>") == f"{LONG}\n{MORE}"
    assert main_text(f"<body>{NAV}{page}") == f"{LONG}\n{MORE}"


def test_a_language_without_known_stop_words():
    assert main_text(f"<body>{NAV}<h1>Корабль</h1><p>{RUSSIAN}</p><p>Конец.</p><footer>О нас</footer>") == f"Корабль\n{RUSSIAN}\nКонец."


def test_inline_adverts_and_hidden_parts_are_left_out():
    page = f'<article><p>{LONG} <span class="ad">Buy <span>now</span></span><b hidden>secret</b><i style="display:none">x</i>End.</p></article>'
    assert main_text(page) == f"{LONG} End."


def test_comments_longer_than_the_article_are_dropped():
    assert main_text(f"<body><div><p>{LONG}</p></div><div class=comments><p>{MORE}</p><p>{MORE}</p><p>{MORE}</p></div>") == LONG


def test_quotes_scripts_and_unclosed_markup():
    assert main_text(f"""<p title="a > b">{LONG}</p><script>var t="</p>"</script><!-- {MORE} --><p>1 < 2 &amp; 3</p>""") == f"{LONG}\n1 < 2 & 3"
    assert main_text(f"<p>{LONG}</p><!-- {MORE}") == LONG
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""


@pytest.mark.parametrize("part", ["<script ", "<a href=\"", "<b <b ", "<!-- ", "</p></div>", "<div><p class=ad>", "<li>x", "<p>" + LONG])
def test_large_pages_take_seconds(part):
    start = time.perf_counter()
    main_text(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 20


class ArticleText(HTMLParser):
    """The text of the article element, its blocks on lines of their own."""

    def __init__(self):
        super().__init__()
        self.inside, self.blocks = False, [""]

    def handle_starttag(self, tag, attrs):
        self.inside = self.inside or tag == "article"
        self.blocks += [""] if tag not in ("b", "i", "a", "br", "em", "span") else []
        self.blocks[-1] += " " if tag == "br" else ""

    def handle_endtag(self, tag):
        self.inside = self.inside and tag != "article"
        self.blocks += [""] if tag not in ("b", "i", "a", "br", "em", "span") else []

    def handle_data(self, data):
        self.blocks[-1] += data if self.inside else ""


def test_pages_give_their_article(spark, sf001):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    wrong = 0
    for r in page_texts(spark, sf001).collect():
        parser = ArticleText()
        parser.feed(html[r.page_id] or "")
        parser.close()
        wrong += r.text != "\n".join(t for b in parser.blocks if (t := " ".join(b.split())))
    assert wrong == 0 and len(html) > 50
