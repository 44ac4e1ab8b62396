"""The main text of web pages, found by scoring the tree of their elements.

Every block passes points for its length and its commas to the elements around it, in full
to the nearest, by halves to those further out. An element's points are discounted by the
share of its text inside links. The element with the most points holds the main text, along
with those siblings that read like a part of it. Menus, footers, adverts, forms, reader
comments and the like are cut before, by the element's name or the words of its class, id
and role.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_NEVER_TEXT = set(
    "applet aside audio button canvas datalist dialog footer form frameset head iframe map math menu nav noembed"
    " noframes noscript object script select style svg template textarea title video".split()
)
_MAIN = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}  # their ids name what follows
_PROSE = _HEADINGS | {"p", "blockquote", "pre", "li", "dt", "dd"}  # parts of a text, never its container
# An element of the first kind ends an open one of the second, if no element of the third lies between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
# Words of a class, id or role that mark what surrounds an article.
_SURROUNDING = set(
    "ad ads advert adverts advertisement adsense advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr masthead"
    " menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promotion"
    " recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe"
    " subscription toolbar widget".split()
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_]\w+")  # such as "with-sidebar": about the layout, not the element
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SIBLING_SHARE = 0.2  # of the best element's points, from which a sibling is kept


def _surrounds(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element is hidden or marked as something around the article."""
    if tag in _NEVER_TEXT or (tag == "header" and not in_article):
        return True
    names = []
    for key, value in attributes:
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and _HIDDEN.search(value or "")):
            return True
        if value and (key in ("class", "role") or (key == "id" and tag not in _HEADINGS)):
            names.append(value)
    if not names or tag in ("html", "body", "main"):
        return False
    words = {word.lower() for word in _WORD.findall(_LAYOUT.sub(" ", " ".join(names)))}
    return not words.isdisjoint(_SURROUNDING) or ("header" in words and not in_article)


class _Tree(HTMLParser):
    """Elements in page order, each with its parent, and the pieces of text between them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.cut, self.in_article = ["html"], [0], [False], [False]
        self.open = [0]
        self.pieces: list[tuple[int, str]] = []  # element, text; a lone space where a block starts or ends

    def _end_open(self, ended: set[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in ended:
                del self.open[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.pieces.append((self.open[-1], " "))
            if tag in _EMPTY:
                return
            if len(self.open) > 1:
                self._end_paragraph()
                if tag in _ENDS:
                    self._end_open(*_ENDS[tag])
        elif tag in _EMPTY:
            return
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.in_article.append(self.in_article[parent] or tag in _MAIN)
        self.cut.append(_surrounds(tag, attrs, self.in_article[parent]))
        self.open.append(len(self.tags) - 1)

    def _end_paragraph(self) -> None:
        """End an open paragraph, unless a block has been opened in it."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag == "p":
                del self.open[depth:]
            if tag not in _INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        inline = tag in _INLINE
        if not inline:
            self.pieces.append((self.open[-1], " "))
        for depth in range(len(self.open) - 1, 0, -1):
            at = self.tags[self.open[depth]]
            if at == tag:
                del self.open[depth:]
                return
            if (inline or tag == "p") and at not in _INLINE:
                return  # the end of an element that isn't open here

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))


def _best_elements(tree: _Tree) -> set[int]:
    """The element that holds the main text, and the siblings to keep with it."""
    tags, parents, cut = tree.tags, tree.parents, tree.cut
    count = len(tags)
    holds_main = [tag in _MAIN for tag in tags]
    for node in range(count - 1, 0, -1):
        holds_main[parents[node]] |= holds_main[node] and not cut[node]
    for node in range(1, count):  # class names don't cut what an article lies in
        cut[node] = cut[parents[node]] or (cut[node] and (tags[node] in _NEVER_TEXT or tags[node] in _MAIN or not holds_main[node]))
    own, commas = [0] * count, [0] * count  # of the text in an element, but in no block within it
    for node, text in tree.pieces:
        if text != " " and not cut[node]:
            own[node] += len(text)
            commas[node] += text.count(",")
    length, linked, points = own.copy(), [0] * count, [0.0] * count
    for node in range(count - 1, 0, -1):
        parent, tag = parents[node], tags[node]
        if tag == "a":
            linked[node] = length[node]
        length[parent] += length[node]
        linked[parent] += linked[node]
        if tag in _INLINE:
            own[parent] += own[node]
            commas[parent] += commas[node]
        elif own[node]:
            around = parent if tag in _PROSE else node
            for share in (1, 2, 4, 8):
                points[around] += (commas[node] + own[node] / 100) / share
                if not around:
                    break
                around = parents[around]
    score = [p * (1 - linked[i] / length[i]) if length[i] else 0.0 for i, p in enumerate(points)]
    best = max(range(count), key=score.__getitem__)
    around = best
    while around:  # an article is kept as a whole
        if tags[around] in _MAIN:
            best = around
        around = parents[around]
    kept = {best}
    if best and tags[best] not in _MAIN:
        enough = _SIBLING_SHARE * score[best]
        for node in range(1, count):
            if parents[node] == parents[best] and length[node] and not cut[node]:
                prose = tags[node] in _PROSE and 4 * linked[node] < length[node]
                if prose or (score[node] > 0 and score[node] >= enough):
                    kept.add(node)
    return kept


def main_text(html: str | None) -> str:
    """The main text of a page as one line; empty if the page is null or has no text outside its surroundings.

    Texts of blocks follow each other in page order with one space between them, white
    space in a block becomes one space, and character references are decoded.
    """
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html + "<!-- -->")  # ends a comment or tag that the page leaves open
    tree.close()
    chosen = _best_elements(tree)
    inside = [False] * len(tree.tags)
    for node, parent in enumerate(tree.parents):  # parents come first
        inside[node] = not tree.cut[node] and (node in chosen or (node > 0 and inside[parent]))
    return " ".join("".join(text for node, text in tree.pieces if text == " " or inside[node]).split())


def main_text_of(html: Column | str) -> Column:
    """``main_text`` of each page of a column."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return extracted(F.col(html) if isinstance(html, str) else html)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars, its code points.

    Pages that are null, empty or without text have an empty text. Repeated rows stay,
    null ids and addresses too, and other columns are left out.
    """
    texts = pages.select("page_id", "url", main_text_of("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
