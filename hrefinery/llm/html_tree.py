"""Parse an HTML page into a tree of block elements with visible text nodes as leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by their rendering and closing rules in the HTML standard.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MAX_DEPTH = 100
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_BARE_TAG = re.compile("</?([a-z1-6]+)>")
_PLAIN_TAGS = _BLOCK_TAGS | _VOID_TAGS | frozenset("a b em i span strong".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and Python's int() rejects strings with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node:
    """A block element or text node. ``names`` holds an element's classes, id and role, and ``prose`` counts a text
    node's characters outside links."""

    def __init__(self, tag: str, names: str = "", text: str = "", prose: int = 0):
        self.tag = tag
        self.names = names
        self.text = text
        self.prose = prose
        self.children: list[Node] = []

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)

    def find(self, tag: str) -> list["Node"]:
        return [node for node in self.walk() if node.tag == tag]


def parse(html: str) -> Node:
    """Parse HTML into a tree, tolerating malformed markup. Nesting deeper than 100 blocks is flattened."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    builder.close()
    return builder.root


class _OpenElement(NamedTuple):
    """An open element. Text is appended to ``block``, and a new block may implicitly close ``block_tag``."""

    tag: str
    is_block: bool
    block: Node
    block_tag: str
    depth: int
    hidden: bool
    in_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body")
        self._open = [_OpenElement("", True, self.root, "", 0, False, False)]
        self._open_counts: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_block = tag in _BLOCK_TAGS or "-" in tag
        while is_block and self._open[-1].block_tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_through(self._open[-1].block_tag)
        _, _, block, block_tag, depth, hidden, in_link = self._open[-1]
        attributes = dict(attrs)
        block_tag = tag if is_block or tag in _NON_PROSE_TAGS else block_tag
        hidden = hidden or tag in _NON_PROSE_TAGS or _is_hidden(attributes)
        in_link = in_link or (tag == "a" and "href" in attributes)
        if is_block and not hidden:
            self._end_text()
            depth += 1
            if depth <= _MAX_DEPTH:
                block.children.append(
                    Node(
                        tag,
                        " ".join(
                            filter(None, map(attributes.get, ("class", "id", "role")))
                        ),
                    )
                )
                block = block.children[-1]
        element = _OpenElement(tag, is_block, block, block_tag, depth, hidden, in_link)
        # Skip formatting-only tags so that thousands of unclosed ones do not grow the stack.
        if (
            is_block
            or self._open_counts[tag]
            or element != self._open[-1]._replace(tag=tag, is_block=False)
        ):
            self._open.append(element)
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            if tag in _BLOCK_TAGS or tag == "br":
                self.handle_data(" ")
        elif (
            tag in _BLOCK_TAGS
            or tag in _NON_PROSE_TAGS
            or "-" in tag
            or self._is_open_in_this_block(tag)
        ):
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0

    def parse_starttag(self, i: int) -> int:
        """Use a fast path for the common case of tags without attributes, which need no lenient parsing."""
        if (match := _BARE_TAG.match(self.rawdata, i)) and match[1] in _PLAIN_TAGS:
            self.handle_starttag(match[1], [])
            return match.end()
        return super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        if not self.cdata_elem and (match := _BARE_TAG.match(self.rawdata, i)):
            self.handle_endtag(match[1])
            return match.end()
        return super().parse_endtag(i)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused."""
        return j

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some Python versions would otherwise raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the page."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_text()

    def _is_open_in_this_block(self, tag: str) -> bool:
        """Check whether ``tag`` is open in the current block, since an inline end tag must not close a block."""
        return (
            next(
                element
                for element in reversed(self._open)
                if element.tag == tag or element.is_block
            ).tag
            == tag
        )

    def _close_through(self, tag: str) -> None:
        while True:
            if self._open[-1].is_block and not self._open[-1].hidden:
                self._end_text()
            closed = self._open.pop()
            self._open_counts[closed.tag] -= 1
            if closed.tag == tag:
                return

    def _end_text(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self._open[-1].block.children.append(
                Node(TEXT, text=text, prose=max(0, len(text) - self._link_chars))
            )
        self._text, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        attributes.get("style") and _HIDDEN_STYLE.search(attributes["style"])
    )
