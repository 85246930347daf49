"""Parse a web page into an element tree and a list of text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags grouped by layout and content type.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Eight significant digits already exceed the maximum code point, so dropping the rest decodes to the same character.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element(NamedTuple):
    """A tree node, with the index of its `parent`. `classes` also includes the `role` and `itemprop` attributes.

    `label` is the `aria-label` attribute, used by screen readers.
    """

    tag: str
    parent: int
    classes: str = ""
    id: str = ""
    label: str = ""


class Block(NamedTuple):
    """Text between two block boundaries.

    `element` is the enclosing block element, and `holder` is the deepest element of any kind containing all the text.
    `distance` is the tree distance from the previous block.
    """

    text: str
    link_chars: int
    element: int
    holder: int
    distance: int


class Page(NamedTuple):
    """Elements and blocks in document order. Element 0 is the root and is its own parent."""

    elements: list[Element]
    blocks: list[Block]


class _OpenElement(NamedTuple):
    """An open element; `block` is the depth of the nearest block element, which may be the element itself."""

    tag: str
    number: int
    is_hidden: bool
    block: int


def read_page(html: str) -> Page:
    """Parse HTML into elements and visible, non-empty blocks, decoding references and collapsing whitespace."""
    parser = _PageParser()
    # HTMLParser fails on huge numeric references and on most marked sections, which browsers treat as comments.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<!-["))
    # A trailing comment closes any unterminated quote, tag or comment, which the parser would retry at every "<" in it.
    parser.feed("""<!-- "' -->""")
    parser.close()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([Element("", 0)], [])
        self._stack = [_OpenElement("", 0, False, 0)]
        # Depths of the open elements by tag, and of elements whose close is deferred until a nested block ends.
        self._open: defaultdict[str, list[int]] = defaultdict(list)
        self._overdue: set[int] = set()
        self._pieces: list[str] = []
        self._link_chars = 0
        # The deepest element containing the current block's text, and the minimum depth reached since that text began.
        self._holder: int | None = None
        self._holder_depth = 0
        self._last_depth = self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while self._open["svg"] and not self._open["foreignobject"]:
                self.handle_endtag("svg")
            self._end_block()
            if (
                self._stack[self._stack[-1].block].tag == "p"
                and not self._stack[-1].is_hidden
            ):
                self.handle_endtag("p")
        elif tag == "br":
            self._end_block()
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(tag)
        elif tag == "main":
            # <main> never belongs inside <nav> or <header>, so assume their end tags are missing.
            self.handle_endtag("nav")
            self.handle_endtag("header")
        is_link_target = (
            tag == "a" and attrs and all(name in ("id", "name") for name, _ in attrs)
        )
        if tag not in _VOID_TAGS and not is_link_target:
            self._enter(
                tag,
                (
                    {}
                    if tag in ("html", "body")
                    else {name: value or "" for name, value in attrs}
                ),
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_block()
        if not self._open[tag]:
            return
        depth = self._open[tag][-1]
        # As in browsers, closing an inline element does not close a block nested inside it.
        if (
            tag not in BLOCK_TAGS
            and depth < self._stack[-1].block
            and not self._stack[depth].is_hidden
        ):
            self._overdue.add(self._open[tag].pop())
            return
        while len(self._stack) > depth or len(self._stack) - 1 in self._overdue:
            self._leave()

    def handle_data(self, data: str) -> None:
        if self._stack[-1].is_hidden:
            return
        self._pieces.append(data)
        if visible_chars := len(data.strip()):
            if self._holder is None:
                self._holder_depth = len(self._stack) - 1
            self._holder = self._stack[self._holder_depth].number
            self._link_chars += visible_chars if self._open["a"] else 0

    def close(self) -> None:
        super().close()
        while self._stack[-1].is_hidden:
            self._stack.pop()
        self._flush()

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        elements = self.page.elements
        element = Element(tag, parent.number)
        is_hidden = parent.is_hidden or tag in _HIDDEN_TAGS
        if attributes:
            classes = " ".join(
                attributes[name]
                for name in ("class", "role", "itemprop")
                if name in attributes
            )
            element = Element(
                tag,
                parent.number,
                classes,
                attributes.get("id", ""),
                attributes.get("aria-label", ""),
            )
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            )
        block_depth = len(self._stack) if tag in BLOCK_TAGS else parent.block
        self._open[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, len(elements), is_hidden, block_depth))
        elements.append(element)

    def _leave(self) -> None:
        if self._stack[-1].tag in BLOCK_TAGS:
            self._end_block()
        tag = self._stack.pop().tag
        depth = len(self._stack)
        if depth in self._overdue:
            self._overdue.remove(depth)
        else:
            self._open[tag].pop()
        self._shallowest, self._holder_depth = min(self._shallowest, depth - 1), min(
            self._holder_depth, depth - 1
        )

    def _end_implied(self, tag: str) -> None:
        while (
            open_tag := self._stack[-1 if tag == "a" else self._stack[-1].block].tag
        ) in _IMPLIED_END_TAGS[tag]:
            self.handle_endtag(open_tag)

    def _end_block(self) -> None:
        if self._pieces and not self._stack[-1].is_hidden:
            self._flush()

    def _flush(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            depth = self._stack[-1].block
            distance = self._last_depth + depth - 2 * min(self._shallowest, depth)
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append(
                Block(
                    text, link_chars, self._stack[depth].number, self._holder, distance
                )
            )
            self._last_depth = self._shallowest = depth
        self._pieces, self._link_chars, self._holder = [], 0, None
