"""Main text of web pages by two passes of block rules.

The first pass cuts a page into blocks of text and decides the clear ones: blocks in navigation,
headers, footers, adverts, notices, forms or comments, and blocks made of links, are boilerplate;
long blocks with the usual share of stop words are text. The second pass gives every other block the
label of the nearest decided block, first within its own article, so that short headings and
one-line paragraphs follow the text they stand in. In a language without known stop words, length and
links decide alone.

Names of elements only hint at boilerplate. A container that holds an article is kept
whatever its name, and so is one with most of the text on a page without an article element. Within an article the rules are stricter, as its own headings and sections carry
names made from their titles: only whole names of known boilerplate count, and blocks made of links are left
to the second pass.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelyard.sources.tables import read_table

MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-z][a-z0-9:-]*))", re.IGNORECASE | re.ASCII)
ATTRIBUTES = re.compile(r"""((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>""")
RAW = {
    name: re.compile(rf"</{name}(?![a-z0-9:-])[^>]*>?", re.IGNORECASE | re.ASCII)
    for name in "script style noscript template textarea select svg iframe title object".split()
}
# Tags whose quotes don't close are rare; after this many a page is read without regard to quotes.
UNCLOSED_QUOTES = 32
CLASSES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""")
HIDDEN = re.compile(r"""(?<![\w-])(?:aria-hidden\s*=\s*["']?true|display\s*:\s*none|visibility\s*:\s*hidden)""", re.IGNORECASE)
WORDS = re.compile(r"\w+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog button head".split())
ARTICLE_TAGS = frozenset(("article", "main"))
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies copyright dialog disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation"
    " newsletter notice pagination pager popup promo promotion related replies reply respond search share sharing sidebar"
    " signup social sponsor sponsored subscribe tags toolbar widget".split()
)
ARTICLE_BOILERPLATE_NAMES = BOILERPLATE_NAMES | frozenset(
    "ad-container ad-slot comment-form comment-list comments-area cookie-banner cookie-notice nav-links"
    " newsletter-signup post-navigation post-tags related-articles related-links related-posts share-bar share-buttons"
    " share-links social-links social-share sponsored-content".split()
)
# Reader comments may be longer than the article they follow.
COMMENT_NAMES = frozenset("comment comments comment-form comment-list comments-area disqus replies respond".split())
# Elements that end without an end tag when one of the same kind starts, up to the element around them.
ENDED_BY_NEXT = {
    **dict.fromkeys(("li",), (frozenset(("li",)), frozenset(("ul", "ol", "menu")))),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl",)))),
    **dict.fromkeys(("td", "th"), (frozenset(("td", "th")), frozenset(("tr", "table")))),
    **dict.fromkeys(("tr",), (frozenset(("tr",)), frozenset(("table",)))),
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
PARAGRAPH = frozenset(("p",)), frozenset("button td th caption table object".split())
TITLED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he in is it its of on or that the this to was were will with"
    " au aux avec dans de des du elle en est et il la le les ne ou par pas pour que qui se sur un une"
    " als auch auf aus bei das dem den der des die ein eine für ist mit nicht sich sie und von zu"
    " al como con del el es esta la las lo los más no para por que se su sus un una y".split()
)
LONG_BLOCK = 70
STOP_SHARE = 0.2
LINK_SHARE = 0.5


class Block(NamedTuple):
    text: str
    linked: int
    boilerplate: bool
    article: int


class Element(NamedTuple):
    """An open element: whether its tag means boilerplate, its article, and the innermost doubtful container."""

    name: str
    boilerplate: bool
    article: int
    doubtful: int


def is_hidden(attrs: str) -> bool:
    return "hidden" in QUOTED.sub("", attrs.lower()).split() or HIDDEN.search(attrs) is not None


def named_boilerplate(name: str, attrs: str, whole_names: bool) -> frozenset[str]:
    """The names of boilerplate that an element carries; with ``whole_names``, parts of longer names don't count."""
    named = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower()) for m in CLASSES.finditer(attrs)]
    if whole_names:
        own = {n for kind, value in named if kind != "id" or name not in TITLED_TAGS for n in value.replace("_", "-").split()}
        return ARTICLE_BOILERPLATE_NAMES & own
    return BOILERPLATE_NAMES & {w for _, value in named for w in re.split(r"[\s_-]+", value)}


def markup(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """``(text before, tag name, whether it ends, attributes)`` of every tag; comments and scripts are left out."""
    at = unclosed = 0
    text = ""
    while m := MARKUP.search(page, at):
        text += page[at : m.start()]
        if not m[2]:
            mark = "-->" if m[0] == "<!--" else ">"
            end = page.find(mark, m.end())
            at = end + len(mark) if end >= 0 else len(page)
            continue
        rest = ATTRIBUTES.match(page, m.end()) if unclosed < UNCLOSED_QUOTES else None
        if rest:
            attrs, at = rest[1], rest.end()
        else:
            unclosed += 1
            end = page.find(">", m.end())
            if end < 0:
                text += page[m.start() :]
                at = len(page)
                break
            attrs, at = page[m.end() : end], end + 1
        name = m[2].lower()
        if name in RAW:
            if not m[1]:
                close = RAW[name].search(page, at)
                at = close.end() if close else len(page)
            continue
        yield text, name, bool(m[1]), attrs
        text = ""
    yield text + page[at:], "", False, ""


class Reader:
    """Cuts one page into blocks."""

    def __init__(self) -> None:
        self.stack = [Element("", False, 0, 0)]
        self.open: Counter[str] = Counter()
        self.found: list[tuple[str, int, Element]] = []
        self.parts: list[str] = []
        self.linked = self.in_link = self.articles = 0
        self.muted = ("", 0)
        self.containers = [{"around": 0, "keep": True, "size": 0, "comments": False}]

    def close(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.found.append((text, self.linked, self.stack[-1]))
        self.parts.clear()
        self.linked = self.in_link = 0
        self.muted = ("", 0)

    def inline(self, name: str, ends: bool, attrs: str) -> None:
        """Inline elements stay in their block, but hidden ones and adverts are left out of it."""
        if name == "br":
            self.parts.append(" ")
        elif name == "a":
            self.in_link = not ends
        muted, depth = self.muted
        if name == muted:
            self.muted = (muted, depth - 1 if ends else depth + 1) if depth > 1 or not ends else ("", 0)
        elif not muted and not ends and attrs and name not in VOID and (named_boilerplate(name, attrs, True) or is_hidden(attrs)):
            self.muted = (name, 1)

    def end(self, names: frozenset[str], scope: frozenset[str]) -> None:
        """Ends the innermost open element of one of these names, if none of ``scope`` stands in between."""
        if not any(self.open[n] for n in names):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].name in names:
                self.open.subtract(e.name for e in self.stack[i:])
                del self.stack[i:]
            elif self.stack[i].name not in scope:
                continue
            return

    def start(self, name: str, attrs: str) -> None:
        if name in ENDS_PARAGRAPH:
            self.end(*PARAGRAPH)
        if name in ENDED_BY_NEXT:
            self.end(*ENDED_BY_NEXT[name])
        if name in VOID:
            return
        _, boilerplate, article, doubtful = self.stack[-1]
        if name in ARTICLE_TAGS and not boilerplate:
            self.articles += not article
            article = article or self.articles
            self.containers[doubtful]["keep"] = True
        boilerplate = boilerplate or (name in BOILERPLATE_TAGS and not (article and name == "header"))
        if attrs and not boilerplate and name not in ("body", "html", *ARTICLE_TAGS):
            names = named_boilerplate(name, attrs, article > 0)
            if names or is_hidden(attrs):
                self.containers.append({"around": doubtful, "keep": False, "size": 0, "comments": bool(names & COMMENT_NAMES)})
                doubtful = len(self.containers) - 1
        self.open[name] += 1
        self.stack.append(Element(name, boilerplate, article, doubtful))

    def read(self, page: str) -> list[Block]:
        for text, name, ends, attrs in markup(page):
            if text and not self.muted[0]:
                self.parts.append(text)
                self.linked += len(text) if self.in_link else 0
            if name in INLINE:
                self.inline(name, ends, attrs)
                continue
            self.close()
            if ends:
                self.end(frozenset((name,)), frozenset())
            elif name:
                self.start(name, attrs)
        dropped = self.dropped()
        return [Block(t, linked, e.boilerplate or dropped[e.doubtful], e.article) for t, linked, e in self.found]

    def dropped(self) -> list[bool]:
        """Which doubtful containers are boilerplate: those without an article, unless the page has none and they hold most of its text."""
        for text, _, inside in self.found:
            if not inside.boilerplate:
                self.containers[inside.doubtful]["size"] += len(text)
        for c in reversed(self.containers[1:]):
            around = self.containers[c["around"]]
            around["size"] += c["size"]
            around["keep"] = around["keep"] or c["keep"]
        result = [False]
        for c in self.containers[1:]:
            small = self.articles > 0 or c["comments"] or 2 * c["size"] <= self.containers[0]["size"]
            result.append(result[c["around"]] or (small and not c["keep"]))
        return result


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, references decoded and white space joined."""
    return Reader().read(page)


def _first_pass(block: Block) -> bool | None:
    if block.boilerplate:
        return False
    if block.linked > LINK_SHARE * len(block.text):
        return None if block.article else False
    if len(block.text) >= LONG_BLOCK:
        words = WORDS.findall(block.text.lower())
        if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
            return True
    return None


def _second_pass(found: list[Block], labels: list[bool | None]) -> list[bool]:
    """Labels of undecided blocks from the nearest decided one (text on a tie), in their article first."""
    result = [bool(x) for x in labels]
    last: dict[int, int] = {}
    before = [-1] * len(found)
    after = [-1] * len(found)
    for order, out in ((range(len(found)), before), (range(len(found) - 1, -1, -1), after)):
        last.clear()
        for i in order:
            scope = found[i].article
            if labels[i] is None:
                out[i] = last.get(scope, -1)
            elif not (scope and found[i].boilerplate):
                last[scope] = i
    for i, label in enumerate(labels):
        if label is None:
            near = [(abs(i - j), not labels[j]) for j in (before[i], after[i]) if j >= 0]
            result[i] = not min(near)[1] if near else found[i].article > 0
    return result


def _without_stop_words(found: list[Block], labels: list[bool | None]) -> list[bool | None]:
    """Labels of a page on which no block was found to be text: long blocks are, or else all that may be."""
    able = [label is None and b.linked <= LINK_SHARE * len(b.text) for b, label in zip(found, labels)]
    long = [a and len(b.text) >= LONG_BLOCK for a, b in zip(able, found)]
    chosen = long if any(long) else able
    return [c or label for c, label in zip(chosen, labels)]


def main_text(page: str | None) -> str:
    """The article of a page, one block per line; empty if there is none."""
    found = blocks(page or "")
    labels = [_first_pass(b) for b in found]
    if True not in labels:
        labels = _without_stop_words(found, labels)
    return "\n".join(b.text for b, kept in zip(found, _second_pass(found, labels)) if kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    Null and empty pages, and pages without an article, have an empty text. Repeated rows are extracted
    each, other columns are ignored, and an empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page.as_py()) for page in part.column("html")]
                yield pa.record_batch(
                    [part.column("page"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=["page", "url", "text", "n_chars"],
                )

    named = pages.select(F.col(id_col).cast("bigint").alias("page"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    found = named.mapInArrow(extract, "page bigint, url string, text string, n_chars bigint")
    return found.withColumnsRenamed({"page": id_col, "url": url_col})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
