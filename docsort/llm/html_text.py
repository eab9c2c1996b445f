"""Main text of web pages by tree scoring.

Each paragraph earns points for its length and its commas and passes them to the element around it, which passes half of all it has got to the
next. An element full of links loses as much of its points as its text is links. The element with most points holds the article; text beside
it that looks like a part of the article stays too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, functions as F

# elements that never hold a page's main text
SKIPPED = frozenset(
    "aside audio button canvas dialog footer form head iframe map menu nav noscript object script select style svg template textarea title video".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time "
    "tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# block elements whose text counts for the element around them
PARAGRAPHS = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
# an open p ends where one of these begins
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre "
    "section table ul".split()
)
SAME_LEVEL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# where the search for an open element of the same level ends
LISTS = frozenset("dl ol table ul".split())
# words in a class, id or role that mark menus, notices, adverts and reader comments
SIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies discussion disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo related replies search share sharing sidebar social sponsored "
    "subscribe toolbar widget".split()
)
LAYOUT_WORDS = frozenset("has no with without".split())
# elements whose content is text up to their own end tag
RAW_TEXT = frozenset("iframe noembed noframes script style textarea title xmp".split())
FULL_PARAGRAPH = 25
_TAG_NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
_TAG_END = re.compile(r">|=\s*([\"'])")
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


def _marks(html: str) -> Iterator[tuple[str, str]]:
    """The page as (tag, attributes) and ("", text) in one pass; end tags begin with a slash. An unfinished last tag is dropped."""
    place, size, unpaired = 0, len(html), set()
    while place < size:
        start = html.find("<", place)
        if start != place:
            yield "", unescape(html[place : start if start >= 0 else size])
        if start < 0:
            return
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            place = end + 3 if end >= 0 else size
            continue
        name = _TAG_NAME.match(html, start + 1)
        if name is None and html[start + 1 : start + 2] not in ("!", "?", "/"):
            yield "", "<"
            place = start + 1
            continue
        end = name.end() if name else start + 1
        while found := _TAG_END.search(html, end):  # a > between quotes does not end the tag
            quote, end = found[1], found.end()
            if quote is None:
                break
            if quote not in unpaired:
                close = html.find(quote, end)
                if close < 0:
                    unpaired.add(quote)
                end = close + 1 or end
        if found is None:
            return
        place = end
        if name:
            tag = name[0].lower()
            yield tag, html[name.end() : end - 1]
            if tag in RAW_TEXT:
                close = re.compile(f"</{tag}", re.I).search(html, place)
                place = close.start() if close else size


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "main"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), unescape("".join(values))
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
        if name in ("class", "id", "role"):
            for each in value.split():
                words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", each)
                if words and words[0].lower() not in LAYOUT_WORDS and any(word.lower() in SIDE_NAMES for word in words):
                    return True
    return False


class _Page:
    """Elements in page order, each with the one around it, and the blocks of text between their borders."""

    def __init__(self, html: str, names_count: bool):
        self.names_count = names_count
        self.around, self.tags, self.dropped = [0], ["html"], [False]
        self.open, self.counts = [("html", 0)], {"html": 1}
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.pieces: list[str] = []
        self.in_link, self.linked = False, 0
        for tag, rest in _marks(html):
            if not tag:
                self._text(rest)
            elif tag[0] == "/":
                self._end(tag[1:])
            else:
                self._start(tag, rest)
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1][1], text, min(self.linked, len(text))))
        self.pieces, self.linked = [], 0

    def _close(self, tags: set[str] | frozenset[str]) -> None:
        while True:
            tag, _ = self.open.pop()
            self.counts[tag] -= 1
            if tag in tags:
                return

    def _close_same_level(self, tags: set[str]) -> None:
        if not any(self.counts.get(tag) for tag in tags):
            return None
        for tag, _ in reversed(self.open):
            if tag in tags:
                return self._close(tags)
            if tag in LISTS:
                return None

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = True
        aside = tag in SKIPPED or (tag == "header" and not self.counts.get("article") and not self.counts.get("main"))
        aside = aside or (self.names_count and bool(attributes) and _is_aside(tag, attributes))
        if tag in VOID or (tag in INLINE and not aside):
            if tag == "br":
                self.pieces.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        self._end_block()
        if tag not in INLINE:
            self.in_link = False
        if tag in ENDS_PARAGRAPH and self.counts.get("p"):
            self._close({"p"})
        if tag in SAME_LEVEL:
            self._close_same_level(SAME_LEVEL[tag])
        parent = self.open[-1][1]
        self.around.append(parent), self.tags.append(tag), self.dropped.append(aside or self.dropped[parent])
        self.open.append((tag, len(self.tags) - 1))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in ("html", "body") and self.counts.get(tag):
            self._end_block()
            self._close({tag})

    def _text(self, data: str) -> None:
        if not self.dropped[self.open[-1][1]]:
            self.pieces.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def _article_blocks(page: _Page) -> list[str]:
    around, tags = page.around, page.tags
    size = len(tags)
    points, chars, linked = [0.0] * size, [0] * size, [0] * size
    for element, text, links in page.blocks:
        holder = around[element] if tags[element] in PARAGRAPHS else element
        points[holder] += (len(text) >= FULL_PARAGRAPH) + text.count(",") + min(len(text) / 100, 3)
        chars[element] += len(text)
        linked[element] += links
    for element in range(size - 1, 0, -1):  # elements inside come later in page order
        points[around[element]] += points[element] / 2
        chars[around[element]] += chars[element]
        linked[around[element]] += linked[element]
    scores = [points[i] * (1 - linked[i] / max(chars[i], 1)) for i in range(size)]
    best = max(range(size), key=lambda i: (scores[i], -i))
    holder, inside = best, best
    while inside:  # an article element around the best one is the whole article
        if tags[inside] == "article" or (tags[inside] == "main" and tags[holder] != "article"):
            holder = inside
        inside = around[inside]
    marked = tags[holder] in ("article", "main")  # the page says where its article is: only others like it may join
    kept = [False] * size
    kept[holder] = True
    for element in range(1, size):
        if kept[around[element]]:
            kept[element] = True
        elif element != holder and around[element] == around[holder] and linked[element] < chars[element] / 4:
            strong = scores[element] >= scores[holder] / 5
            kept[element] = (strong and tags[element] == "article") if marked else (strong or tags[element] in PARAGRAPHS)
    return [text for element, text, _ in page.blocks if kept[element]]


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, white space within and between them as one blank.

    Menus, headers, footers, asides, forms, scripts and styles are left out, as are elements whose class, id or role names a menu, a notice, an
    advert or reader comments. If nothing is left then, these names are not heeded. Null, empty and text-free pages give an empty text.
    """
    for names_count in (True, False):
        page = _Page(html or "", names_count)
        if page.blocks:
            return " ".join(_article_blocks(page))
    return ""


def extract_text(html: str) -> Column:
    """The main text of a column of pages; never null."""

    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return F.pandas_udf(extract, "string")(F.coalesce(html, F.lit("")))
