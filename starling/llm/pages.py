"""Main text of web pages: boosted trees judge every DOM node, and the best consistent choice over the tree is kept.

The trees learn from page layouts that this module makes up by rule, whose main
text is known: menus, notices, adverts, comments and the like around and inside
an article, with telling and with meaningless attributes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starling.llm.boosting import Trees, boost
from starling.llm.words import text_slices

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript title svg math iframe object select button textarea canvas audio video datalist".split())
IN_HEAD = set("head html base basefont bgsound link meta noframes noscript script style template title".split())
DRAWN = {"svg", "math"}
IN_DRAWN = set("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
NOT_DRAWN = set("""blockquote body center dd div dl dt h1 h2 h3 h4 h5 h6 hr img li menu ol p pre table ul
    b big br code em i s small span strike strong sub sup tt u var""".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr br input""".split())
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
SCOPES = set("ul ol dl table body html article section div nav aside footer header main form".split())
ASIDE_TAGS = set("nav footer aside form menu dialog fieldset".split())
MAIN_TAGS = {"article", "main"}
GROUPS = {"p": 1, "h1": 2, "h2": 2, "h3": 2, "h4": 2, "h5": 2, "h6": 2, "li": 3, "ul": 4, "ol": 4, "dl": 4, "blockquote": 5, "pre": 5,
          "figcaption": 5, "td": 6, "th": 6, "tr": 7, "table": 7, "div": 8, "section": 8, "header": 9, "article": 10, "main": 10}
ASIDE_WORDS = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright discussion disclaimer dropdown footer footnav form header login masthead menu menubar modal nav navbar navigation newsletter notice
    pagination popup promo promotion recommended related replies reply respond search share sharing shoutbox sidebar signup skip social
    sponsor sponsored subscribe tags toolbar topbar widget""".split())
MAIN_WORDS = set("article articlebody blog body content entry main page post story text".split())
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
UNFINISHED = re.compile("</?[A-Za-z]")
MARK = "\x01"


class Page(HTMLParser):
    """Block elements and runs of text of one page, as a tree in page order; node 0 is the page."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.tokens = [0], ["html"], [()]
        self.text: list[str | None] = [None]
        self.linked = [0]
        self.open = [0]
        self.depths: dict[str, list[int]] = {}
        self.hidden: list[str] = []
        self.parts: list[str] = []
        self.link_chars = self.links = 0
        self.feed(html)
        if UNFINISHED.match(self.rawdata):
            self.rawdata = ""
        self.close()
        self._end_run()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections of an unknown kind end at the next ``>``, as browsers read them."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def _add(self, tag: str, tokens: tuple, text: str | None, linked: int) -> None:
        self.parent.append(self.open[-1])
        self.tag.append(tag)
        self.tokens.append(tokens)
        self.text.append(text)
        self.linked.append(linked)

    def _end_run(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self._add(self.tag[self.open[-1]], (), text, min(self.link_chars, len(text)))
            self.parts, self.link_chars = [], 0

    def _innermost(self, tags: set[str]) -> int:
        """Depth of the last opened element with one of the tags; 0 if none is open."""
        return max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)

    def _leave(self, tags: set[str], stop: set[str]) -> None:
        at = self._innermost(tags)
        if at and at >= self._innermost(stop):
            self._end_run()
            while len(self.open) > at:
                self.depths[self.tag[self.open.pop()]].pop()

    def _end_hidden(self, tag: str) -> None:
        """End hidden elements that were left open, if ``tag`` cannot start inside them."""
        if tag == "body" or (self.hidden == ["head"] and tag not in IN_HEAD):
            self.hidden = []
        elif tag in ("button", "select") and tag in self.hidden:
            del self.hidden[self.hidden.index(tag) :]
        elif tag in NOT_DRAWN:
            at = next((i for i in range(len(self.hidden) - 1, -1, -1) if self.hidden[i] in DRAWN | IN_DRAWN), None)
            if at is not None and self.hidden[at] in DRAWN:
                del self.hidden[at:]
        if self.hidden and tag in CLOSES and not SCOPES.union(CLOSES).intersection(self.hidden):
            if self._innermost(CLOSES[tag]) > self._innermost(SCOPES):
                self.hidden = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            self._end_hidden(tag)
        if self.hidden:
            if tag not in VOID and tag not in INLINE:
                self.hidden.append(tag)
            return
        if tag in HIDDEN:
            self.hidden.append(tag)
            return
        if tag in INLINE:
            if tag == "a":
                self.links += 1
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag in VOID:
            return
        self._end_run()
        self.links = 0
        self._leave({"p"}, SCOPES)
        if tag in CLOSES:
            self._leave(CLOSES[tag], SCOPES - {tag})
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "aria-label", "itemprop"))
        self._add(tag, tuple(x.lower() for x in TOKEN.findall(named)), None, 0)
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(len(self.tag) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag in INLINE:
            self.handle_starttag(tag, attrs)
            if tag == "a":
                self.links = max(0, self.links - 1)
        elif tag not in HIDDEN and not DRAWN.intersection(self.hidden):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag) :]
            return
        if self.hidden:
            # The block around a hidden element closes, so the element was left open.
            if tag in INLINE or not self.depths.get(tag):
                return
            self.hidden = []
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            self._leave({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data)


def features(page: Page) -> np.ndarray:
    """One row per node: its tag and attributes, what stands above it, its subtree's text, and its siblings."""
    count = len(page.tag)
    parent = np.array(page.parent)
    own = np.zeros((count, 12))
    size, links, marks, tags = np.zeros(count), np.array(page.linked, float), np.zeros(count), np.zeros(count)
    for i, (tag, tokens, text) in enumerate(zip(page.tag, page.tokens, page.text)):
        above = own[parent[i]]
        row = own[i]
        if text is None:
            aside, main = sum(t in ASIDE_WORDS for t in tokens), sum(t in MAIN_WORDS for t in tokens)
            row[:] = (0, GROUPS.get(tag, 0), aside, main, tag in ASIDE_TAGS, tag in MAIN_TAGS, above[6] + (above[2] > 0), above[7] + (above[3] > 0),
                      above[8] + above[4], above[9] + above[5], above[10] + 1, tag == "header")
            tags[i] = 1
        else:
            row[:] = (1, *above[1:10], above[10] + 1, above[11])
            row[6:10] += above[2] > 0, above[3] > 0, above[4], above[5]
            size[i], marks[i] = len(text), text.count(",") + text.count(".")
    for i in range(count - 1, 0, -1):
        for sums in (size, links, marks, tags):
            sums[parent[i]] += sums[i]
    place, siblings = np.zeros(count), np.bincount(parent[1:], minlength=count)
    before, after = np.zeros(count), np.zeros(count)
    last: dict[int, int] = {}
    for i in range(1, count):
        left = last.get(page.parent[i])
        if left is not None:
            place[i], before[i], after[left] = place[left] + 1, size[left], size[i]
        last[page.parent[i]] = i
    whole = max(size[0], 1)
    return np.column_stack([
        own, np.log1p(size), links / np.maximum(size, 1), np.log1p(tags), size / (tags + 1), marks / np.maximum(size, 1),
        place, siblings[parent], size / np.maximum(size[parent], 1), np.log1p(before), np.log1p(after), size / whole, np.arange(count) / count])


def choose(parent: list[int], odds: np.ndarray) -> np.ndarray:
    """The most likely nodes with main text, where a node can only be chosen if all nodes above it are."""
    gain = odds.copy()
    for i in range(len(parent) - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    chosen = gain > 0
    for i in range(1, len(parent)):
        chosen[i] &= chosen[parent[i]]
    return chosen


def _layout(draw: np.random.Generator) -> str:
    """A made-up page whose main text carries a mark at the start of each run."""
    pick = lambda *options: options[draw.integers(len(options))]
    words = lambda n: " ".join("x" * int(k) + pick("", "", "", "", "", ",", ".") for k in draw.integers(1, 11, max(1, n)))
    blind = draw.random() < 0.25
    name = lambda *options: "" if blind or draw.random() < 0.1 else f' {pick("class", "class", "id")}="{pick(*options)}"'
    items = lambda n, k, mark="": "".join(f'<li><a href="#">{mark}{words(int(draw.integers(1, k)))}</a></li>' for _ in range(n))
    prose = lambda n, mark="": "".join(f"<p>{mark}{words(int(draw.integers(4, 120)))}.</p>" for _ in range(n))

    def aside() -> str:
        n = int(draw.integers(1, 9))
        return pick(
            lambda: f"<nav{name('menu', 'main-nav')}><ul>{items(n, 4)}</ul></nav>",
            lambda: f"<div{name('menu', 'navbar', 'breadcrumbs', 'topbar')}><ul>{items(n, 4)}</ul></div>",
            lambda: f"<div class=\"{pick('ad', 'ads', 'advert', 'ad-slot', 'sponsored', 'promo')}\">{words(int(draw.integers(2, 40)))}</div>",
            lambda: f"<aside{name('sidebar', 'related')}><h3>{words(3)}</h3><ul>{items(n, 9)}</ul>{prose(int(draw.integers(0, 3)))}</aside>",
            lambda: f"<div class=\"{pick('sidebar', 'widget', 'related-posts')}\"><h3>{words(3)}</h3>{prose(int(draw.integers(1, 3)))}</div>",
            lambda: f"<div class=\"{pick('cookie-notice', 'notice', 'consent-banner', 'newsletter', 'alert')}\"><p>{words(int(draw.integers(5, 40)))}</p></div>",
            lambda: f"<form{name('search', 'login')}><label>{words(2)}</label><input><p>{words(int(draw.integers(1, 12)))}</p></form>",
            lambda: f"<div class=\"{pick('share', 'social', 'tags')}\">{items(n, 2)}</div>",
            comments,
        )()

    def comments() -> str:
        each = "".join(pick(lambda: f'<div class="comment">{prose(1)}</div>', lambda: f"<li>{prose(1)}</li>")() for _ in range(int(draw.integers(1, 6))))
        tag = pick("section", "div", "ol", "ul")
        return f"<{tag} {pick('id', 'class')}=\"{pick('comments', 'comment-list', 'replies', 'discussion')}\"><h3>{words(2)}</h3>{each}</{tag}>"

    def main() -> str:
        parts = [pick("", f"<h1>{MARK}{words(int(draw.integers(2, 12)))}</h1>", f"<header><h1>{MARK}{words(6)}</h1></header>")]
        for _ in range(int(draw.integers(1, 8))):
            parts.append(pick(
                lambda: prose(int(draw.integers(1, 4)), MARK), lambda: prose(1, MARK), lambda: f"<h2>{MARK}{words(4)}</h2>{prose(1, MARK)}",
                lambda: f"<ul>{''.join(f'<li>{MARK}{words(int(draw.integers(2, 25)))}</li>' for _ in range(4))}</ul>",
                lambda: f"<ul>{items(int(draw.integers(2, 9)), 12, MARK)}</ul>",
                lambda: f"<blockquote>{prose(1, MARK)}</blockquote>", lambda: f"<div>{MARK}{words(int(draw.integers(3, 90)))}.</div>",
                lambda: f"<table><tr><td>{MARK}{words(2)}</td><td>{MARK}{words(3)}</td></tr></table>")())
            if draw.random() < 0.12:
                parts.append(aside())
        tag = pick("article", "article", "main", "div", "section")
        named = name("content", "post", "entry-content", "article-body", "story", "main") if tag in ("div", "section") else name("post", "page", "x")
        return f"<{tag}{named}>{''.join(parts)}</{tag}>"

    def bare() -> str:
        """A page of text alone, of any length."""
        text = lambda: f"{MARK}{words(int(draw.integers(1, pick(6, 30, 120))))}"
        return "".join(pick(
            lambda: f"<p>{text()}</p>", lambda: f"<h1>{text()}</h1><p>{text()}</p>", lambda: f"<div>{text()}</div>",
            lambda: text() if plain else f"<p>{text()}</p>", lambda: f"<article><p>{text()}</p></article>")() for plain in [True] + [False] * int(draw.integers(0, 4)))

    if draw.random() < 0.15:
        return f"<html><body>{bare()}</body></html>"
    top = pick("", f"<header{name('header', 'masthead')}><a>{words(2)}</a><p>{words(int(draw.integers(1, 9)))}</p></header>")
    end = pick(f"<footer>{words(int(draw.integers(2, 40)))}</footer>", f'<div class="footer">{words(int(draw.integers(2, 40)))}</div>', "")
    body = top + "".join(aside() for _ in range(int(draw.integers(0, 4)))) + main() + "".join(aside() for _ in range(int(draw.integers(0, 3)))) + end
    return f"<html><body>{pick(body, f'<div>{body}</div>', f'<div id=page><div>{body}</div></div>')}</body></html>"


@lru_cache(1)
def trained(pages: int = 800, seed: int = 11) -> Trees:
    """Trees fitted to made-up layouts; the same for the same arguments."""
    draw = np.random.default_rng(seed)
    rows, labels = [], []
    for _ in range(pages):
        page = Page(_layout(draw))
        holds = np.array([bool(t) and t.startswith(MARK) for t in page.text], float)
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parent[i]] = max(holds[page.parent[i]], holds[i])
        rows.append(features(page))
        labels.append(holds)
    return boost(np.concatenate(rows), np.concatenate(labels))


def main_texts(htmls: list[str | None], trees: Trees) -> list[str]:
    """Main text of each page; pages are judged together."""
    pages = [Page(html or "") for html in htmls]
    odds = np.split(trees.log_odds(np.concatenate([features(p) for p in pages])), np.cumsum([len(p.tag) for p in pages])[:-1])
    return [" ".join(t for t, kept in zip(page.text, choose(page.parent, own)) if t and kept) for page, own in zip(pages, odds)]


def extract_pages(pages: DataFrame, html: str = "html", text: str = "text", trees: Trees | None = None) -> DataFrame:
    """``pages`` with the main text in place of ``html``, as the last column ``text``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space. Null, empty and
    markup-only pages have an empty text. A column named ``text`` is replaced.
    """
    trees = trees or trained()
    kept = [c for c in pages.columns if c not in (html, text)]
    schema = pages.select(*(f"`{c}`" for c in kept)).schema.add(text, "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html):
            found = pa.array(main_texts(batch.column(html).to_pylist(), trees), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], names=[*kept, text])

    return pages.mapInArrow(extract, schema)
