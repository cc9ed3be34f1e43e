"""The main text of web pages, found by scoring the tree of their elements.

Every paragraph passes points for its length and its commas to the elements around it, the nearest one
most.  An element's points count less the more of its text is links.  The element with the most points
is the article; what stands beside it is kept if it reads like text too.  Menus, notices, comments and
the like are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareline.llm.texts import appended

#: Elements without content.
VOID = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
UNSEEN = frozenset("""script style noscript template iframe object svg canvas audio video map head title select datalist
    button textarea""".split())
#: Elements that hold what surrounds an article.
AROUND = frozenset("nav footer aside form dialog menu search".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rp rt s samp
    small span strike strong sub sup time tt u var""".split())
#: Elements that are a piece of text, not a container of pieces.
TEXT = frozenset("p pre h1 h2 h3 h4 h5 h6 li dt dd td th blockquote figcaption caption summary address".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An element that begins while one of these is open ends it, unless one of the second set lies between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}), "body": ({"head"}, set()),
}
#: Words in a class, id or role that mark what surrounds an article.
AROUND_WORDS = frozenset("""ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies dialog footer gdpr login masthead menu menubar menus modal nav navbar
    navigation newsletter notice notices notification overlay paywall pager pagination popup promo promoted promotion
    recommendations recommended related search share sharing sidebar signup skip social sponsor sponsored subscribe
    subscription toast toolbar widget""".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus discussion replies reply respond".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNFINISHED = re.compile(r"<[A-Za-z/!?]")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

#: Points that an article element has from the start.
ARTICLE_POINTS = 25.0
#: Share of the best element's points from which a neighbour is kept, and of links from which a list,
#: table or division is a menu.
NEIGHBOUR_SHARE, MENU_SHARE, MENU_LINKS = 0.2, 0.5, 3


@dataclass
class Element:
    """An element by its place among all elements in page order, and that of its parent."""

    tag: str
    parent: int
    words: frozenset[str] = frozenset()
    hidden: bool = False


@dataclass
class Page(HTMLParser):
    """The elements of a page, and its blocks of text: (element, text, letters in links)."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self._open, self._text, self._linked, self.links = [], [], 0, [0]
        # Depths at which elements of each kind are open, and those of elements that make blocks.
        self._depths: dict[str, list[int]] = {}
        self._around: list[int] = []
        self._enter(0)

    def _enter(self, i: int):
        tag, depth = self.elements[i].tag, len(self._open)
        self._open.append(i)
        self._depths.setdefault(tag, []).append(depth)
        if tag not in INLINE:
            self._around.append(depth)

    def _end_block(self):
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[self._around[-1]], text, min(self._linked, len(text))))
        self._text, self._linked = [], 0

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self._depths[t][-1] for t in tags if self._depths.get(t)), default=0)

    def _close(self, tags: Iterable[str], border: int):
        """End the innermost open element of ``tags`` and all in it, if it is deeper than ``border``."""
        depth = self._innermost(tags)
        if depth > border:
            while len(self._open) > depth:
                tag = self.elements[self._open.pop()].tag
                self._depths[tag].pop()
                if tag not in INLINE:
                    self._around.pop()

    def handle_starttag(self, tag, attrs):
        if tag in VOID or tag == "html":
            self._text.append(" " if tag == "br" else "")
            if tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            self._close(("p",), self._innermost(("td", "th", "button", "object")))
            if tag in HEADINGS:
                self._close(HEADINGS, self._innermost(("div", "section", "article", "td")))
        if tag in ENDED_BY:
            ended, within = ENDED_BY[tag]
            self._close(ended, self._innermost(within))
        given = {name: value or "" for name, value in attrs}
        named = " ".join(given.get(name, "") for name in ("class", "id", "role", "itemprop"))
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or bool(_HIDDEN.search(given.get("style", "")))
        self.elements.append(Element(tag, self._open[-1], frozenset(w.lower() for w in _WORD.findall(named)), hidden))
        self._enter(len(self.elements) - 1)
        self.links.append(int(tag == "a"))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # the slash ends void elements only

    def handle_endtag(self, tag):
        if tag in INLINE:
            # An end tag without a beginning in the same block says nothing.
            self._close((tag,), self._around[-1])
        elif tag not in VOID:
            self._end_block()
            self._close((tag,), self._innermost(("table",)) if tag in ("p", "li", "div") else 0)

    def handle_data(self, data):
        self._text.append(data)
        if self._depths.get("a"):
            self._linked += len(data.strip())

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, 0)  # pages have no such sections; up to ">" it is a comment

    def close(self):
        if _UNFINISHED.match(self.rawdata):
            self.rawdata = ""  # the page breaks off inside a tag or comment
        super().close()
        self._end_block()


def _left_out(elements: list[Element]) -> list[bool]:
    """Which elements hold no text of an article, by their names."""
    headline = [False] * len(elements)  # a headline or the page's main part lies in it
    for i in range(len(elements) - 1, 0, -1):
        e = elements[i]
        headline[i] |= e.tag in ("main", "h1")
        headline[e.parent] |= headline[i]
    out, in_article = [False] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        in_article[i] = in_article[e.parent] or e.tag == "article"
        around = e.tag in AROUND or (e.tag == "header" and not in_article[i])
        named = e.tag not in ("body", "main") and (
            e.words & COMMENT_WORDS or (e.words & AROUND_WORDS and e.tag != "article"))
        pardoned = headline[i] and e.tag not in ("nav", "footer", "header", "menu", "dialog")
        out[i] = out[e.parent] or e.tag in UNSEEN or e.hidden or bool((around or named) and not pardoned)
    return out


def _sums(elements: list[Element], values: list[float]) -> list[float]:
    """Each element's value with those of all elements in it."""
    values = list(values)
    for i in range(len(elements) - 1, 0, -1):
        values[elements[i].parent] += values[i]
    return values


def main_text(html: str) -> str:
    """The article of a page: its blocks of text in order, an empty line between them."""
    page = Page()
    page.feed(html)
    page.close()
    elements = page.elements
    out = _left_out(elements)
    blocks = [b for b in page.blocks if not out[b[0]]]
    if not blocks:
        return ""
    letters, linked = [0.0] * len(elements), [0.0] * len(elements)
    for at, text, links in blocks:
        letters[at] += len(text)
        linked[at] += links
    letters, linked = _sums(elements, letters), _sums(elements, linked)
    links = _sums(elements, page.links)
    density = [part / whole if whole else 0.0 for part, whole in zip(linked, letters)]

    def is_menu(i: int) -> bool:
        return elements[i].tag not in TEXT and links[i] >= MENU_LINKS and density[i] > MENU_SHARE

    for i, e in enumerate(elements[1:], 1):
        out[i] = out[i] or out[e.parent] or is_menu(i)

    points = [ARTICLE_POINTS if e.tag == "article" else 0.0 for e in elements]
    for at, text, _ in blocks:
        if out[at] or elements[at].tag in HEADINGS:
            continue
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        around = elements[at].parent if elements[at].tag in TEXT and at else at
        for share in (1, 2, 6, 9, 12):
            points[around] += worth / share
            around = elements[around].parent
            if around < 0:
                break
    points = [0.0 if gone else p * (1 - d) for p, d, gone in zip(points, density, out)]
    best = max(range(len(points)), key=points.__getitem__)
    outer = best
    while outer > 0 and elements[outer].tag != "article":
        outer = elements[outer].parent
    best = outer if outer > 0 else best

    def reads_like_text(i: int) -> bool:
        return density[i] <= MENU_SHARE and (elements[i].tag in TEXT or points[i] >= NEIGHBOUR_SHARE * points[best])

    kept = [False] * len(elements)
    for i, e in enumerate(elements):
        beside = best > 0 and elements[best].tag != "article" and e.parent == elements[best].parent and reads_like_text(i)
        kept[i] = not out[i] and (i == best or beside or (e.parent >= 0 and kept[e.parent]))
    return "\n\n".join(text for at, text, _ in blocks if kept[at])


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", chars_col: str = "n_chars") -> DataFrame:
    """``pages`` with the main text of each page and its length in characters.

    White space within a block becomes one blank.  A page that is null, empty or without text gives an
    empty text.  Repeated rows and nulls elsewhere stay as they are; columns with the new names are
    replaced."""

    def extracted(data: np.ndarray, starts: np.ndarray) -> list[pa.Array]:
        raw = data.tobytes()
        texts = [main_text(raw[a:b].decode(errors="replace")) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return appended(pages, {text_col: "string", chars_col: "long"}, html_col, extracted)
