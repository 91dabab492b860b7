"""The main text of web pages, found by scoring the tree of their elements.

Every paragraph passes points for its length and its commas to the elements around it, less with each
step outwards and less the more of its text lies in links. The container with the most points is kept,
with those of its siblings that score alike. Menus, forms, comments and the like are left out
beforehand, by their tags, roles and names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.texts import small_batches

# A comment, another declaration, or a tag with its name and attributes. What never ends takes the rest.
_MARKUP = re.compile(r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
                           |(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
                           |[!?/][^>]*+(?:>|\Z))""", re.X | re.S)
_NAMED = re.compile(r"""(?<![^\s"'/])(class|id|role|itemprop|style|hidden|aria-hidden)(?=[\s=/]|\Z)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++)))?""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is text for programs, without tags in it.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "mark", "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Cells of one table row belong to one block.
CELLS = {"td", "th"}
# Their points go to the element around them.
PARAGRAPHS = {"p", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "blockquote", "figcaption", "summary", "caption"}
ARTICLES = {"article", "main"}
# An element of the first kind ends an open one of the same row, if no element of the last column is between.
SIBLINGS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
            "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}

# Never part of an article: tags, roles, and words in the names of classes and ids.
LEFT_OUT = {"head", "nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "noscript", "template", "svg",
            "canvas", "object", "audio", "video", "map"}
LEFT_OUT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "menu", "menubar", "toolbar",
                  "alert", "alertdialog", "dialog", "status"}
LEFT_OUT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "sponsor", "sponsored", "promo",
                  "promotion", "banner", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager",
                  "sidebar", "aside", "widget", "footer", "masthead", "comment", "comments", "disqus", "replies", "respond",
                  "cookie", "cookies", "consent", "gdpr", "notice", "notification", "alert", "popup", "modal", "overlay",
                  "newsletter", "subscribe", "subscription", "signup", "login", "share", "sharing", "social", "related",
                  "recommended", "recommendations", "toolbar", "copyright", "disclaimer", "paywall"}
# Names and roles that speak for an element, and the points that they are worth.
ARTICLE_NAMES = {"article", "articlebody", "body", "content", "entry", "main", "post", "story", "text"}
NAMED_POINTS = 25.0
# A sibling is kept with this share of the best container's points, or if its own text reads like prose.
SIBLING_SHARE = 0.2
PROSE_CHARS = 80
# Outside a marked article, lists and boxes with a larger share of their text in links are menus.
MOST_LINKED = 0.5


@dataclass
class _Element:
    """An element of the tree: its own blocks come in page order with those of its children."""
    parent: int
    tag: str
    points: float = 0.0
    article: bool = False
    chars: int = 0
    linked: int = 0
    names: set = field(default_factory=set)


def _names(attributes: str) -> tuple[set[str], str, bool]:
    """The words in an element's class and id, its role, and whether it is hidden."""
    names, role, hidden = set(), "", False
    for found in _NAMED.finditer(attributes) if attributes else ():
        kind, value = found[1].lower(), found[2] or found[3] or found[4] or ""
        if kind in ("class", "id", "itemprop"):
            names.update(w.lower() for w in _WORDS.findall(value))
            if kind == "itemprop" and value.lower() == "articlebody":
                names.add("articlebody")
        elif kind == "role":
            role = value.lower().strip()
        elif kind == "style":
            hidden |= re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I) is not None
        elif kind == "hidden" or value.lower() == "true":
            hidden = True
    return names, role, hidden


class _Page:
    """A page's elements and its blocks of text: (element, text, characters in links)."""

    def __init__(self, html: str):
        self.elements = [_Element(-1, "")]
        self.blocks: list[tuple[int, str, int]] = []
        # Open elements: tag, number in ``elements`` and whether they are left out; and where each tag is open.
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.linked = 0
        self._read(html)

    def _read(self, html: str) -> None:
        at, end = 0, len(html)
        while at < end:
            found = _MARKUP.search(html, at)
            self._text(html[at:found.start() if found else end])
            if not found:
                break
            at = found.end()
            if tag := found["tag"]:
                tag = tag.lower()
                if found["close"]:
                    self._close(tag)
                elif tag in RAW:
                    over = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I).search(html, at)
                    at = over.end() if over else end
                else:
                    self._start(tag, found["attributes"])
        self._flush()

    def _text(self, text: str) -> None:
        if text and not self.open[-1][2]:
            text = unescape(text)
            self.pieces.append(text)
            if self.places["a"]:
                self.linked += len("".join(text.split()))

    def _flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1][1], text, self.linked))
        self.pieces, self.linked = [], 0

    def _pop_to(self, place: int) -> None:
        """Close the open element at ``place`` and all inside it."""
        if any(tag not in INLINE and tag not in CELLS for tag, _, _ in self.open[place:]):
            self._flush()
        for tag, _, _ in self.open[place:]:
            self.places[tag].pop()
        del self.open[place:]

    def _last(self, *tags: str) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag == "hr":
                self._flush()
            elif tag == "br" and not self.open[-1][2]:
                self.pieces.append(" ")
            return
        inline = tag in INLINE
        if not inline and self.places["p"]:
            self._pop_to(self._last("p"))
        if tag in SIBLINGS:
            ended, around = SIBLINGS[tag]
            if (place := self._last(*ended)) > self._last(*around):
                self._pop_to(place)
        if tag == "a" and self.places["a"]:
            self._pop_to(self._last("a"))
        if tag in CELLS:
            self.pieces.append(" ")
        elif not inline:
            self._flush()
        _, parent, left_out = self.open[-1]
        number = parent
        if not left_out:
            names, role, hidden = _names(attributes)
            left_out = self._left_out(tag, names, role, hidden, parent)
            if not left_out and not inline and tag not in CELLS:
                number = len(self.elements)
                marked = tag in ARTICLES or role in ARTICLES or "articlebody" in names
                points = NAMED_POINTS * (marked + bool(names & ARTICLE_NAMES)) if tag not in PARAGRAPHS else 0.0
                self.elements.append(_Element(parent, tag, points, marked or self.elements[parent].article, names=names))
        self.places[tag].append(len(self.open))
        self.open.append((tag, number, left_out))

    def _left_out(self, tag: str, names: set[str], role: str, hidden: bool, parent: int) -> bool:
        if tag in ("html", "body"):
            return False
        if tag in LEFT_OUT or role in LEFT_OUT_ROLES or hidden:
            return True
        if tag == "header" or "header" in names:
            # The head of an article has its title; that of a page doesn't belong to it.
            return not (self.elements[parent].article or names & (ARTICLE_NAMES - {"main", "body"}))
        return bool(names & LEFT_OUT_NAMES) and tag != "main"

    def _close(self, tag: str) -> None:
        if not self.places[tag]:
            return
        place = self.places[tag][-1]
        if tag not in INLINE or all(t in INLINE for t, _, _ in self.open[place:]):
            self._pop_to(place)

    def main_text(self) -> str:
        elements, blocks = self.elements, self.blocks
        for number, text, linked in blocks:
            points = (1 + text.count(",") + len(text) / 100) * max(0.0, 1 - linked / len(text))
            if elements[number].tag in PARAGRAPHS:
                number = elements[number].parent
            share = 1
            while number >= 0 and share < 8:
                elements[number].points += points / share
                number, share = elements[number].parent, share * 2
        for number, text, linked in blocks:
            elements[number].chars += len(text)
            elements[number].linked += linked
        for element in reversed(elements[1:]):
            elements[element.parent].chars += element.chars
            elements[element.parent].linked += element.linked
        for element in elements:
            element.points *= 1 - min(1.0, element.linked / max(1, element.chars))
        best = max((i for i, e in enumerate(elements) if e.tag not in PARAGRAPHS), key=lambda i: elements[i].points)
        while elements[best].parent >= 0 and elements[elements[best].parent].article:
            best = elements[best].parent
        inside = [False] * len(elements)
        for i, element in enumerate(elements):
            if i == best or (element.parent >= 0 and inside[element.parent]):
                inside[i] = element.article or not self._menu(element)
            elif element.parent == elements[best].parent and i and not elements[best].article:
                prose = element.chars >= PROSE_CHARS and element.tag in PARAGRAPHS and 4 * element.linked < element.chars
                inside[i] = prose or element.points >= SIBLING_SHARE * elements[best].points > 0
        return "\n".join(text for number, text, _ in blocks if inside[number])

    @staticmethod
    def _menu(element: _Element) -> bool:
        return element.tag in ("ul", "ol", "div", "section", "table") and element.linked > MOST_LINKED * element.chars


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order, one a line. NULL has none."""
    return _Page(html).main_text() if html else ""


def extract(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add ``output``: the main text of each page, without what surrounds the article.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line ends. Elements that are never closed, closed twice or wrongly nested are read as
    browsers read them. Pages that are NULL, empty or have no text outside menus and the like give an
    empty text. Rows are neither dropped nor merged; a column named like ``output`` is replaced.
    """
    small_batches(pages.sparkSession)

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    return pages.withColumn(output, texts(html))
