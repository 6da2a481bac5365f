"""Lenient HTML parser for content extraction. Builds a tree of block elements with text runs as leaves."""

import html
import re
from collections import Counter
from typing import NamedTuple

ROOT_TAG = "#root"
TEXT_TAG = "#text"
CONTROL_TAG = "#control"

# HTML tags grouped by how they affect the visible text.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp
    small span strike strong sub sup time tt u var html head body""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed frame img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noframes noembed iframe".split()
)
_INVISIBLE_TAGS = frozenset(
    "template svg object video audio canvas map select datalist button".split()
)
_CONTROL_TAGS = frozenset({"input", "textarea", "select", "button"})
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Node(NamedTuple):
    """An element or leaf node. Nodes are listed in document order, and ``parent`` is an index into that list."""

    parent: int
    depth: int
    tag: str
    names: str = (
        ""  # class, id and role; a leaf inherits them from an inline element that wraps all of its text
    )
    text: str = ""
    link_chars: int = 0
    lead_chars: int = (
        0  # length of the leading text if it is wrapped in an inline element, e.g. an author's name
    )


class _OpenElement(NamedTuple):
    tag: str
    node: int  # node index of the innermost visible block
    block: int  # stack index of the innermost block, visible or not
    hidden: bool
    inline_names: str


def parse_page(markup: str) -> list[Node]:
    """Parse any string into nodes, root first. Unmatched end tags are ignored and open elements close at end of input.

    Scripts, styles, comments and hidden elements produce no text. In text leaves, character references are decoded and
    whitespace is collapsed and trimmed. Leaves are split at block boundaries and line breaks.
    """
    builder, position = _TreeBuilder(), 0
    markup = markup.removeprefix("\ufeff")
    while match := _MARKUP_PATTERN.search(markup, position):
        if match.start() > position:
            builder.add_text(markup[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag := tag.lower(), attributes)
            if tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                end_tag_match = _RAW_TEXT_END_PATTERNS[tag].search(markup, position)
                position = end_tag_match.end() if end_tag_match else len(markup)
    builder.add_text(markup[position:])
    builder.end_leaf()
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, ROOT_TAG)]
        self._stack = [_OpenElement(ROOT_TAG, 0, 0, False, "")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._piece_names: set[str] = set()
        self._link_chars = self._lead_chars = 0

    def add_text(self, raw_text: str) -> None:
        if self._stack[-1].hidden:
            return
        text = (
            html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pieces.append(text)
        if text.strip():
            if not self._piece_names:
                self._lead_chars = (
                    len(text)
                    if self._stack[-1].tag in _INLINE_TAGS and not self._open_tags["a"]
                    else 0
                )
            self._piece_names.add(self._stack[-1].inline_names)
        if self._open_tags["a"]:
            self._link_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _CONTROL_TAGS:
            self._add_node(CONTROL_TAG)
        if tag in _BREAK_TAGS:
            self.end_leaf()
        elif not (
            tag in _VOID_TAGS
            or tag in _RAW_TEXT_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            self._open(tag, *_parse_attributes(attributes))

    def end(self, tag: str) -> None:
        if tag in _HEADING_TAGS:
            tag = next(
                (
                    heading
                    for heading in sorted(_HEADING_TAGS)
                    if self._open_tags[heading]
                ),
                tag,
            )
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p" or tag in _BREAK_TAGS:
            self.end_leaf()

    def end_leaf(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            names = self._piece_names.pop() if len(self._piece_names) == 1 else ""
            self._add_node(
                TEXT_TAG,
                names,
                text,
                min(self._link_chars, len(text)),
                self._lead_chars,
            )
        self._pieces, self._piece_names, self._link_chars = [], set(), 0

    def _open(self, tag: str, names: str, is_hidden: bool) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS
        if tag == "a":
            self.end(tag)
        while is_block and (
            (outer_tag := self._stack[self._stack[-1].block].tag) == "p"
            or outer_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.end(outer_tag)
        _, node_index, block_index, is_parent_hidden, parent_names = self._stack[-1]
        is_hidden = (
            is_parent_hidden
            or tag in _INVISIBLE_TAGS
            or (is_hidden and tag not in ("html", "body"))
        )
        if is_block and not is_hidden:
            self.end_leaf()
            node_index = self._add_node(tag, names)
        if tag in _INLINE_TAGS:
            self._stack.append(
                _OpenElement(
                    tag, node_index, block_index, is_hidden, parent_names or names
                )
            )
        else:
            self._stack.append(
                _OpenElement(tag, node_index, len(self._stack), is_hidden, "")
            )
        self._open_tags[tag] += 1

    def _close(self) -> str:
        if self._stack[-1].node != self._stack[-2].node:
            self.end_leaf()
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _add_node(self, tag: str, *fields: str | int) -> int:
        parent = self._stack[-1].node
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, tag, *fields))
        return len(self.nodes) - 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-joined class, id and role, and whether it is hidden."""
    if not attributes:
        return "", False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    return names, "hidden" in values or bool(
        "style" in values and _HIDDEN_STYLE_PATTERN.search(values["style"])
    )
