"""Per-page helper for ``html_pages`` that extracts a page's title and tables.

An open cell or row is implicitly closed by the next one, or by the end of its table or page. Rows
and cells of a nested table belong only to that table. Markup inside comments and scripts is not
parsed. Tags are tokenized with a single regular expression, which is several times faster than
``html.parser``; this matters because page parsing dominates the cost of a scrape.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<tag> (?P<raw_tag>script|style)(?=[\s/>]) | /?[a-z][^\s/>]*+ )
        (?P<attributes> (?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+ ) (?:>|\Z)
        (?(raw_tag) (?P<raw_text>.*?) (?=</(?P=raw_tag)[\s/>]|\Z) )
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# HTML void elements never have content or an end tag. Comments are treated the same way.
COMMENT_TAG = "#comment"
_VOID_TAGS = {
    COMMENT_TAG,
    *"area base br col embed hr img input link meta source track wbr".split(),
}
_CELL_TAGS = {"td", "th"}
_ROW_TAGS = {"tr", *_CELL_TAGS}
_TABLE_TAGS = {"table", "thead", "tbody", "tfoot", *_ROW_TAGS}


class Element:
    """An HTML element whose children are elements and text nodes."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str):
        self.tag = tag
        self.attributes = attributes
        self.children: list[Element | str] = []

    def attribute(self, name: str) -> str | None:
        """Return an attribute's value, or None if it is absent."""
        for key, *value_groups in _ATTRIBUTE_PATTERN.findall(self.attributes):
            if key.lower() == name:
                return _unescape_entities("".join(value_groups))
        return None

    def descendants(self, without=()) -> Iterator[Element | str]:
        """Yield all descendants in document order, skipping the subtrees listed in ``without``."""
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif node not in without:
                yield node
                stack += node.children[::-1]

    def find(self, tag: str, without=()) -> Element | None:
        """Return the first descendant element named ``tag``, or None if there is none."""
        for node in self.descendants(without):
            if not isinstance(node, str) and node.tag == tag:
                return node
        return None

    def text_nodes(self, without=()) -> list[str]:
        """Return all descendant text nodes, including blank ones."""
        return [node for node in self.descendants(without) if isinstance(node, str)]

    def sole_text(self) -> str | None:
        """Return the text at the end of a chain of single-child elements, or None otherwise."""
        node = self
        while not isinstance(node, str):
            if len(node.children) != 1:
                return None
            node = node.children[0]
        return node


class Table(NamedTuple):
    """A table's class attribute and its cells by row, excluding rows of nested tables."""

    css_class: str | None
    rows: list[list[Element]]


def read_title(html: str | None) -> str | None:
    """Return the text of a page's first title element, or None if it has none."""
    parts, text_start = None, 0
    for match in _MARKUP_PATTERN.finditer(html or ""):
        tag = (match["tag"] or "").lower()
        if parts is not None:
            parts.append(_unescape_entities(html[text_start : match.start()]))
            if tag == "/title":
                return "".join(parts)
        elif tag == "title":
            parts = []
        text_start = match.end()
    return (
        None
        if parts is None
        else "".join(parts) + _unescape_entities(html[text_start:])
    )


def read_tables(html: str | None) -> list[Table]:
    """Return a page's tables in the order of their start tags."""
    tables, parent_builders, builder = [], [], None
    for tag, attributes, text in _iter_tags(html):
        if tag == "table":
            element = Element(tag, attributes)
            if builder:
                builder.path[-1].children.append(element)
            parent_builders.append(builder)
            builder = _TableBuilder(element)
            tables.append(Table(element.attribute("class"), builder.rows))
        elif not builder:
            continue
        elif tag == "/table":
            builder = parent_builders.pop()
        elif tag[0] == "/":
            builder.end(tag[1:])
        else:
            builder.start(Element(tag, attributes))
        if text and builder:
            builder.path[-1].children.append(text)
    return tables


class _TableBuilder:
    """Builds one table, indexing open elements by tag to avoid scanning a deep element stack."""

    def __init__(self, element: Element):
        self.rows: list[list[Element]] = []
        self.path = [element]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def start(self, element: Element) -> None:
        tag, depths = element.tag, self._depths
        if tag in _ROW_TAGS:
            if (
                depths_to_close := depths["td"]
                + depths["th"]
                + (depths["tr"] if tag == "tr" else [])
            ):
                self._close_from(min(depths_to_close))
            if tag == "tr":
                self.rows.append([])
            elif depths["tr"]:
                self.rows[-1].append(element)
        self.path[-1].children.append(element)
        if tag not in _VOID_TAGS:
            depths[tag].append(len(self.path))
            self.path.append(element)

    def end(self, tag: str) -> None:
        if open_depths := self._depths.get(tag):
            cell_depths = self._depths["td"] or self._depths["th"]
            if (
                tag in _TABLE_TAGS
                or not cell_depths
                or open_depths[-1] > cell_depths[-1]
            ):
                self._close_from(open_depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self.path) > depth:
            self._depths[self.path.pop().tag].pop()


def _iter_tags(html: str | None) -> Iterator[tuple[str, str, str]]:
    """Yield each tag or comment with its attributes and the text that follows it."""
    parts = iter(_MARKUP_PATTERN.split(html or "")[1:])
    for tag, _, attributes, raw_text, text in zip(
        *[parts] * (_MARKUP_PATTERN.groups + 1)
    ):
        text = raw_text or (_unescape_entities(text) if "&" in text else text)
        yield (tag.lower(), attributes, text) if tag else (COMMENT_TAG, "", text)


def _unescape_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects numeric entities that are thousands of digits long.
        return text
