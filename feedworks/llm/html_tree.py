"""Parse a batch of possibly malformed web pages into trees of block elements and text blocks."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

TEXT, BOX, PARAGRAPH, TITLE, HEADING, LIST, ITEM, TABLE, CELL, QUOTE, FIGURE = range(11)
# Marks: an element's purpose, inferred from its tag, class, id or role. FURNITURE means boilerplate.
UNMARKED, ARTICLE, POST, MAIN, HEADER, FURNITURE = range(6)

_KINDS = {
    tag: kind
    for kind, tags in {
        BOX: "div section article main nav aside header footer form fieldset center details dialog",
        PARAGRAPH: "p address",
        TITLE: "h1",
        HEADING: "h2 h3 h4 h5 h6 summary legend",
        LIST: "ul ol dl menu",
        ITEM: "li dt dd",
        TABLE: "table thead tbody tfoot tr",
        CELL: "td th",
        QUOTE: "blockquote pre",
        FIGURE: "figure figcaption caption",
    }.items()
    for tag in tags.split()
}
_TAG_MARKS = {"article": ARTICLE, "main": MAIN, "header": HEADER}
_TAG_MARKS |= dict.fromkeys("nav aside footer form dialog menu".split(), FURNITURE)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CONTROL_TAGS = frozenset("input button select textarea".split())
# Open elements that are implicitly closed by a new block element.
_CLOSED_BY_ANY = frozenset("p h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY = {
    tag: _CLOSED_BY_ANY | set(closed_tags.split())
    for tags, closed_tags in {
        "li": "li",
        "dt dd": "dt dd",
        "td th": "td th",
        "tr": "td th tr",
    }.items()
    for tag in tags.split()
}

# Keywords matched in a class, id or role. FURNITURE takes precedence over the other marks.
_NAME_MARKS = {
    FURNITURE: r"ads?|adv|advert\w*|ads(bygoogle|ense|lot)|ad(box|unit)|sponsor\w*|promo\w*|banner"
    r"|\w*nav|nav(bar|igation)|\w*menu|breadcrumbs?|crumbs|pager|pagination|toolbar|topbar|masthead"
    r"|\w*footer|foot|contentinfo|copyright|legal|disclaimer|side|sidebar|aside|rail|complementary"
    r"|widgets?|related|recommend\w*|teasers?|popular|trending|share|sharing|social|tags"
    r"|comments?|commentlist|reply|replies|respond|responses|discussion|disqus|feedback"
    r"|cookies?|consent|gdpr|notices?|alert|popup|modal|dialog|overlay|paywall"
    r"|newsletter|subscri\w+|signup|login|search|skip",
    HEADER: r"header|head",
    POST: r"article|post|entry|story|prose",
    MAIN: r"main|content",
}
_NAME_PATTERNS = {
    mark: re.compile(rf"\b({words})\b") for mark, words in _NAME_MARKS.items()
}
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I
)
# Classes that describe a state or topic, such as has-sidebar, say nothing about the element itself.
_MODIFIER_CLASS = re.compile(
    r"(?<![\w-])(has|no|with|without|is|layout|tag|category)-\S+"
)
_WORD_BREAK = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Matches a comment, a raw text element, a tag, or a declaration. Each may extend to the end of the
# page if unterminated, so that no input is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>])"
    rf"{_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?"
    r"|[!?][^>]*>?)",
    re.S | re.I | re.A,
)
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 256
_LINE_BREAK = " \n"


class Forest:
    """The nodes of a batch of pages, stored in document order as one array per property.

    Every page has a root. Its descendants are only text blocks and block elements that contain text.
    ``chars``, ``linked`` (characters inside links), ``controls`` and ``size`` are subtree totals.
    """

    def __init__(self, pages: Iterable[str]):
        rows, self.texts = [], []
        for page in pages:
            _PageParser(rows, self.texts).read(page)
        columns = np.array(rows, np.int64).reshape(-1, 8).T
        self._link(*columns[:2])
        columns[5:] = [self.summed_up(column) for column in columns[5:]]
        keep_mask = (columns[5] > 0) | (self.depth == 0)
        parent, depth, self.kind, self.mark, self.signature, *sums = columns[
            :, keep_mask
        ]
        self.chars, self.linked, self.controls = sums
        self._link((np.cumsum(keep_mask) - 1)[parent], depth)
        self.size = self.summed_up(np.ones_like(depth))
        self.page = np.cumsum(depth == 0) - 1

    def summed_up(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree."""
        sums = values.astype(np.int64)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def passed_down(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` along the path from the root to each node."""
        values = values.copy()
        for level in self.levels[1:]:
            values[level] = np.maximum(values[level], values[self.parent[level]])
        return values

    def _link(self, parent: np.ndarray, depth: np.ndarray) -> None:
        """Set the tree structure and group nodes by depth into ``levels``. A root is its own parent."""
        self.parent, self.depth = parent, depth
        self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )


class _PageParser:
    """Parse a page, appending a row per node: parent, depth, kind, mark, signature, chars, linked, controls."""

    def __init__(self, rows: list[list[int]], texts: list[str]):
        self._rows, self._texts = rows, texts
        # Stack of open elements as (tag, node index). The index is None for hidden or skipped content.
        self._stack = [("", len(rows))]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._link_depth = 0
        rows.append([len(rows), 0, BOX, UNMARKED, 0, 0, 0, 0])

    def read(self, page: str) -> None:
        tokens = [None] * 4 + _MARKUP.split(page.removeprefix("\ufeff"))
        for raw_text_tag, closing_slash, tag, attributes, text in zip(
            *[iter(tokens)] * 5
        ):
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
            elif raw_text_tag:
                self._count_control(raw_text_tag.lower())
            if text and self._stack[-1][1] is not None:
                text = (
                    unescape(_LONG_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                self._pieces.append(text)
                self._linked += len(text) if self._link_depth else 0
        while self._stack:
            self._pop()

    def _open(self, tag: str, attributes: str) -> None:
        kind = _KINDS.get(tag)
        if kind is None:
            self._count_control(tag)
            if tag in _VOID_TAGS:
                return self._break_line(tag)
        else:
            while self._stack[-1][0] in _CLOSED_BY.get(tag, _CLOSED_BY_ANY):
                self._pop()
        parent = self._stack[-1][1]
        names = " ".join(_NAME_ATTRIBUTE.findall(attributes)) if attributes else ""
        mark = _classify_element(tag, names)
        is_inline_boilerplate = (
            kind is None and mark == FURNITURE and tag not in ("html", "body")
        )
        if parent is None or is_inline_boilerplate or _is_hidden(tag, attributes):
            if not attributes.endswith("/"):
                self._push(tag, None)
        elif kind is not None:
            self._end_block()
            signature = zlib.crc32(_WORD_BREAK.sub("", names).encode()) if names else 0
            self._push(tag, self._add_node(kind, mark, signature, 0, 0))
        elif tag == "a":
            self._link_depth = len(self._stack) if "href" in attributes.lower() else 0

    def _close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _push(self, tag: str, node: int | None) -> None:
        self._stack.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        if self._stack[-1][1] is not None:
            self._end_block()
        tag, _ = self._stack.pop()
        self._open_tags[tag] -= 1
        if len(self._stack) < self._link_depth:
            self._link_depth = 0
        return tag

    def _count_control(self, tag: str) -> None:
        if tag in _CONTROL_TAGS and self._stack[-1][1] is not None:
            self._rows[self._stack[-1][1]][-1] += 1

    def _break_line(self, tag: str) -> None:
        """Treat a single <br> as whitespace, and end the block on two in a row or on an <hr>."""
        if tag not in ("br", "hr") or self._stack[-1][1] is None:
            return
        recent = [
            piece
            for piece in self._pieces[-2:]
            if piece is _LINE_BREAK or piece.strip()
        ]
        if tag == "hr" or (recent and recent[-1] is _LINE_BREAK):
            self._end_block()
        else:
            self._pieces.append(_LINE_BREAK)

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self._add_node(
                    TEXT, UNMARKED, 0, len(text), min(self._linked, len(text))
                )
                self._texts.append(text)
            self._pieces, self._linked = [], 0

    def _add_node(self, *properties: int) -> int:
        depth = min(len(self._stack), _MAX_DEPTH)
        self._rows.append([self._stack[depth - 1][1], depth, *properties, 0])
        return len(self._rows) - 1


def _classify_element(tag: str, names: str) -> int:
    tag_mark = _TAG_MARKS.get(tag, UNMARKED)
    if not names:
        return tag_mark
    words = _WORD_BREAK.sub(" ", _MODIFIER_CLASS.sub("", names)).lower()
    name_mark = next(
        (mark for mark, pattern in _NAME_PATTERNS.items() if pattern.search(words)),
        UNMARKED,
    )
    return FURNITURE if name_mark == FURNITURE else tag_mark or name_mark


def _is_hidden(tag: str, attributes: str) -> bool:
    if "hidden" not in attributes and "none" not in attributes:
        return tag in _NON_TEXT_TAGS
    is_hidden = "hidden" in _QUOTED.sub("", attributes).replace("=", " =").split()
    is_hidden = is_hidden or bool(_HIDING_STYLE.search(attributes))
    return tag in _NON_TEXT_TAGS or (is_hidden and tag not in ("html", "body"))
