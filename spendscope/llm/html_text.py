"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block elements. The first pass decides each
block by link density, length and the share of stop words, and by what its
surroundings say about themselves (a menu, a footer ...). That a block stands in
a marked article is one more sign for it, but no proof. The second pass gives the
blocks that stay open the label of the nearest decided ones of the same part of
the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is it that for on with as was are be by this from or an at not have which but they you his her their "
    "der die das und ist ein eine den dem des mit von zu für auf im nicht auch es sich als bei nach aus wie "
    "le la les et un une du dans que qui sur pour par pas au aux avec ce cette est sont plus "
    "el los las y una en por con para del se su al lo como más pero son".split()
)

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as part of a page's text.
HIDDEN = frozenset("script style head title noscript template svg iframe object select option button textarea canvas audio video math datalist".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold text itself. Their ids are often made of it, so their names say nothing of what surrounds the article.
TEXTS = HEADINGS | {"p", "pre", "blockquote"}
#: Elements that hold no content, so that they have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that surround something other than the article.
ASIDE = frozenset("nav header footer aside form menu dialog".split())
#: Words of a class, an id or a role that say the same of any container.
ASIDE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal "
    "overlay newsletter subscribe signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer header masthead "
    "comment comments disqus respond replies share sharing social related recommended toolbar widget search complementary contentinfo".split()
)
#: Words that mark the article itself.
MAIN_WORDS = frozenset("article articlebody content entry main post story".split())

MOST_LINKS, SHORT, LONG, FEW_STOPS, MANY_STOPS = 0.2, 70, 200, 0.05, 0.12
MOST_LINKS_IN_PROSE = 0.5

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
GOOD, BAD, OPEN = 1, 0, None


@dataclass
class Block:
    """One block of text with what its surroundings say."""

    part: int  #: number of the article it stands in, 0 outside of any
    aside: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    heading: bool = False

    def stops(self) -> float:
        """The share of stop words."""
        words = self.text.lower().split()
        return sum(map(STOP_WORDS.__contains__, words)) / max(len(words), 1)

    def first_label(self, known_language: bool = True) -> int | None:
        """Good, bad, or open for the second pass; stop words tell nothing of an article in an unknown language."""
        if self.aside:
            return BAD
        if self.part and self.heading and len(self.text) < LONG:
            return OPEN  # an article's headings often link to it
        if self.linked > MOST_LINKS * len(self.text):
            prose = len(self.text) >= SHORT and self.linked <= MOST_LINKS_IN_PROSE * len(self.text)
            return GOOD if prose and self.stops() >= MANY_STOPS else BAD
        if len(self.text) < SHORT:
            return BAD if self.linked and not self.part else OPEN
        stops = self.stops()
        if stops >= MANY_STOPS or stops >= FEW_STOPS and (self.part or len(self.text) >= LONG) or self.part and not known_language:
            return GOOD
        return BAD if stops < FEW_STOPS and len(self.text) < LONG and not self.part else OPEN


class _Blocks(HTMLParser):
    """Collects the blocks of a page; end tags that fit nothing are passed over."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool]] = []  # elements around, each with its part and whether it is beside the article
        self.names: Counter[str] = Counter()  # how many elements of each name are open
        self.parts = self.hidden = self.links = 0
        self.block = Block(0, False)

    def push(self, tag: str, part: int, aside: bool) -> None:
        self.open.append((tag, part, aside))
        self.names[tag] += 1

    def pop(self) -> str:
        tag = self.open.pop()[0]
        self.names[tag] -= 1
        return tag

    def cut(self) -> None:
        self.block.text = " ".join("".join(self.block.pieces).split())
        if self.block.text:
            self.blocks.append(self.block)
        _, part, aside = self.open[-1] if self.open else ("", 0, False)
        self.block = Block(part, aside)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden += 1
            self.push(tag, *(self.open[-1][1:] if self.open else (0, False)))
        elif tag == "br":
            self.handle_data("\n")
        elif tag == "a":
            self.links += 1
        elif tag in BLOCKS:
            if self.open and self.open[-1][0] == "head":  # its end tag may be left out
                self.pop()
                self.hidden -= 1
            if tag in ("article", "main"):  # neither stands in a menu, so an open menu was left unclosed
                while self.open and self.open[-1][0] in ("nav", "menu", "ul", "ol", "li"):
                    self.pop()
            part, aside = self.open[-1][1:] if self.open else (0, False)
            names = [x.lower() for key, value in attrs if key in ("class", "id", "role", "itemprop") for x in (value or "").split()]
            says = {x.lower() for key, value in attrs if key in ("class", "id", "role", "itemprop") for name in (value or "").split() if not re.match("(has|with|no)[-_]", name) for x in _NAME.findall(name)}
            about = tag not in ("html", "body", "main") and tag not in TEXTS
            aside = aside or tag in ASIDE or about and bool(says & (ASIDE_WORDS if tag != "article" else {"comment", "comments"}))
            if not part and not aside and (tag in ("article", "main") or not MAIN_WORDS.isdisjoint(names)):
                self.parts += 1
                part = self.parts
            if tag not in VOID:
                if tag in ("p", "li", "td", "th", "tr", "dt", "dd") and self.open and self.open[-1][0] == tag:
                    self.pop()  # its end tag may be left out
                self.push(tag, part, aside)
            self.links = 0
            self.cut()
            self.block.part, self.block.aside, self.block.heading = part, aside, tag in HEADINGS

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(self.links - 1, 0)
        elif tag in BLOCKS or tag in HIDDEN:
            if self.names[tag]:
                while (name := self.pop()) != tag:
                    self.hidden -= name in HIDDEN
                self.hidden -= tag in HIDDEN
            if tag in BLOCKS:
                self.cut()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.block.pieces.append(data)
            if self.links:
                self.block.linked += len(data.strip())


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page that have text, in order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.cut()
    return parser.blocks


def nearest(labels: dict[int, int | None], places: Iterable[int]) -> list[int | None]:
    """For each place the decided label before it, with its distance, as far as there is one."""
    out, last, at = [], OPEN, 0
    for i in places:
        if labels[i] is not OPEN:
            last, at = labels[i], i
        out.append((last, abs(i - at)))
    return out


def main_text(html: str | None) -> str:
    """The blocks of the article, joined by line feeds; empty if there are none.

    An open block between a good and a bad one follows the nearer, and the good
    one if both are as near. Open blocks of a marked article without any good one
    are kept, and so are those of a page without marks or decided blocks.
    """
    blocks = blocks_of(html or "")
    marked = any(x.part and not x.aside for x in blocks)
    parts: dict[int, list[int]] = {}
    for i, x in enumerate(blocks):
        if x.part and x.aside:
            continue  # what stands beside an article's text says nothing about its neighbours
        parts.setdefault(x.part, []).append(i)
    kept: set[int] = set()
    for part, places in parts.items():
        members = [blocks[i] for i in places]
        known_language = any(len(x.text) >= SHORT and x.stops() >= FEW_STOPS for x in members)
        labels = {i: x.first_label(known_language) for i, x in zip(places, members)}
        follow = GOOD in labels.values() or not part
        before = nearest(labels, places)
        after = nearest(labels, reversed(places))[::-1]
        for i, x, (left, m), (right, n) in zip(places, members, before, after):
            label = labels[i]
            if label is OPEN:
                near = [(distance, -other) for other, distance in ((left, m), (right, n)) if other is not OPEN]
                label = -min(near)[1] if near and follow else GOOD if part or not marked else BAD
            if label == GOOD:
                kept.add(id(x))
    return "\n".join(x.text for x in blocks if id(x) in kept)


def extract_text(html: Column) -> Column:
    """Main text of a column of whole pages; null and empty pages give the empty text."""

    @F.pandas_udf(T.StringType())
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return texts(html)
