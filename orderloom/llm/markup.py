"""Parse HTML into a tree of element and text nodes in linear time, tolerating malformed or deeply nested markup."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Inline elements. All other elements start and end a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rb ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Void elements have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End-tag patterns for raw text elements, whose content is neither markup nor visible text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# These tags are ignored because the whole page is parsed under a single body node.
_IMPLIED_TAGS = frozenset("html head body".split())
# Maps a start tag to the open elements it implicitly closes and the elements that act as scope boundaries.
_IMPLICIT_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ()),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}
# Matches a comment, tag or declaration. If unterminated, the match extends to the end of the page.
_MARKUP_RE = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
# Python rejects integer strings with thousands of digits, so long character references are truncated.
# Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An HTML element or text node.

    Elements store their raw attributes in ``text``. Text nodes have an empty ``tag``, decoded ``text`` and the index
    of their ``block``. Nodes are listed in document order, and an element's subtree extends to ``end`` (exclusive).
    """

    tag: str
    text: str
    parent: int
    end: int
    block: int


def parse_html(page: str) -> list[Node]:
    """Parse a page into nodes, body first. Scripts, styles and comments are skipped, and end tags may be missing."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_RE.search(page, position):
        builder.add_text(page[position : match.start()])
        position, (is_end_tag, tag, attributes) = match.end(), match.groups()
        if not tag or (tag := tag.lower()) in _IMPLIED_TAGS:
            continue
        if is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = (
                _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
                if not attributes.endswith("/")
                else position
            )
        else:
            builder.open(tag, attributes)
    builder.add_text(page[position:])
    return builder.finished()


class _TreeBuilder:
    def __init__(self) -> None:
        self._nodes = [Node("body", "", 0, 0, 0)]
        self._block = 0
        # The stack of open elements, their stack depths by tag, and the depths of open block elements.
        self._path = [0]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._block_depths = [0]

    def add_text(self, text: str) -> None:
        if text:
            decoded = (
                html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._nodes.append(
                Node("", decoded, self._path[-1], len(self._nodes) + 1, self._block)
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self._block += 1
        if tag in _VOID_TAGS or (
            tag in ("svg", "math", "a") and attributes.endswith((" /", '"/', "'/"))
        ):
            return
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = (
                max((self._depths[name][-1] for name in names), default=0)
                for names in _IMPLICIT_CLOSE_RULES[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag not in INLINE_TAGS:
            if self._depths["p"][-1] == self._block_depths[-1] > 0:
                self._close_from(self._block_depths[-1])
            self._block_depths.append(len(self._path))
        self._depths[tag].append(len(self._path))
        self._nodes.append(Node(tag, attributes, self._path[-1], 0, self._block))
        self._path.append(len(self._nodes) - 1)

    def close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if tag not in INLINE_TAGS:
            self._block += 1
        # The end tag of a formatting element must not close a block that was opened inside it.
        if depth and (
            tag == "a" or tag not in INLINE_TAGS or depth > self._block_depths[-1]
        ):
            self._close_from(depth)

    def finished(self) -> list[Node]:
        self._close_from(1)
        self._nodes[0].end = len(self._nodes)
        return self._nodes

    def _close_from(self, depth: int) -> None:
        while len(self._path) > depth:
            element = self._nodes[self._path.pop()]
            element.end = len(self._nodes)
            self._depths[element.tag].pop()
            if element.tag not in INLINE_TAGS:
                self._block_depths.pop()
                self._block += 1
