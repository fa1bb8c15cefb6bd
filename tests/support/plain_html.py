"""Pure-Python reference implementation of the scraping rules, using a full ``html.parser`` tree."""

import re
import unicodedata
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from downrange.operators.scraping import LAUNCH_TABLE_CLASS
from tests.support.handmade import read_table


@dataclass(eq=False)
class Node:
    tag: str
    parent: "Node | None" = None
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def all(self, *tags: str) -> list["Node"]:
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                matches += [child] * (child.tag in tags) + child.all(*tags)
        return matches

    def closest(self, *tags: str) -> "Node | None":
        return self if self.tag in tags else self.parent and self.parent.closest(*tags)

    def own(self, *tags: str) -> list["Node"]:
        return [
            node
            for node in self.all(*tags)
            if node.closest("table") is self.closest("table")
        ]

    @property
    def texts(self) -> list[str]:
        return [
            t for c in self.children for t in (c.texts if isinstance(c, Node) else [c])
        ]

    @property
    def sole_text(self) -> str | None:
        only_child = self.children[0] if len(self.children) == 1 else None
        return only_child.sole_text if isinstance(only_child, Node) else only_child

    @property
    def link_text(self) -> str | None:
        return next((link.sole_text for link in self.all("a")), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.at = Node("root")
        self.after_text = False

    def close_open(self, tags, boundary_tags):
        node = self.at.closest(*tags, *boundary_tags)
        if node and node.tag in tags:
            self.at = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th", "tr"):
            self.close_open(("td", "th"), ["table"])
        if tag == "tr":
            self.close_open(["tr"], ["table"])
        node = Node(tag, self.at, dict(attrs))
        self.at.children.append(node)
        self.after_text = False
        if tag not in ("br", "meta", "img", "comment"):
            self.at = node

    def handle_endtag(self, tag):
        is_table_tag = tag in ("table", "tbody", "tr", "td", "th")
        self.close_open([tag], ["table"] if is_table_tag else ["table", "td", "th"])
        self.after_text = False

    def handle_comment(self, data):
        self.handle_starttag("comment", [])

    def handle_data(self, data):
        self.at.children.append(
            self.at.children.pop() + data if self.after_text else data
        )
        self.after_text = True


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


@cache
def pages(data_dir: str) -> list[dict]:
    return [
        {**page, "tree": parse_html(page["html"])}
        for page in read_table(data_dir, "launch_pages")
    ]


def find_launch_tables(page: dict) -> list[tuple[int, Node]]:
    tables = enumerate(page["tree"].all("table"))
    return [
        (i, node)
        for i, node in tables
        if node.attributes.get("class") == LAUNCH_TABLE_CLASS
    ]


def find_launch_table_rows(page: dict) -> list[tuple[tuple, Node]]:
    return [
        ((page["page_id"], table_idx, row_idx), row)
        for table_idx, table in find_launch_tables(page)
        for row_idx, row in enumerate(table.own("tr"))
    ]


def parse_flight_number(row: Node) -> str | None:
    text = next((th.sole_text for th in row.own("th")), None)
    return text.strip() if text and re.fullmatch("[0-9]+", text.strip()) else None


def header_names(page: dict) -> list[tuple[int, str]]:
    names = []
    for table in parse_html(page["html"]).all("table")[2:3]:
        for th in table.own("th"):
            for tag in ("br", "a", "sup"):
                for node in th.all(tag)[:1]:
                    node.parent.children.remove(node)
            parts = [
                "".join(c.texts) if isinstance(c, Node) else c for c in th.children
            ]
            names.append(" ".join(parts).strip())
    return [
        (i, name) for i, name in enumerate(names) if not re.fullmatch("[0-9]*", name)
    ]


def scrape_records(page: dict) -> list[dict]:
    return [
        {**dict(zip(("page_id", "table_idx", "row_idx"), key)), **_record(row)}
        for key, row in find_launch_table_rows(page)
        if parse_flight_number(row)
    ]


def scrape_records_with_revision(page: dict) -> list[list]:
    """Return the page's records as lists, with ``url`` and ``revised_at`` after the key columns."""
    rows = [list(record.values()) for record in scrape_records(page)]
    return [[*row[:3], page["url"], page["revised_at"], *row[3:]] for row in rows]


def _record(row: Node) -> dict:
    cells = row.own("td")

    def parse_cell(index, parser):
        try:
            return parser(cells[index])
        except IndexError:
            return None

    def parse_mass(cell):
        text = unicodedata.normalize("NFKD", "".join(cell.texts)).strip()
        amount, unit, _ = text.partition("kg")
        return amount + unit if unit else text[:1] or "0"

    return {
        "flight_no": parse_flight_number(row),
        "launch_site": parse_cell(2, lambda cell: cell.link_text),
        "payload": parse_cell(3, lambda cell: cell.link_text),
        "payload_mass": parse_cell(4, parse_mass),
        "orbit": parse_cell(5, lambda cell: cell.link_text),
        "customer": parse_cell(6, lambda cell: cell.link_text),
        "launch_outcome": parse_cell(7, lambda cell: cell.texts[0]),
        "version_booster": parse_cell(
            1, lambda cell: "".join(cell.texts[:-2:2]) or cell.link_text
        ),
        "booster_landing": parse_cell(8, lambda cell: cell.texts[0]),
        "date": parse_cell(0, lambda cell: cell.texts[0].strip().strip(",")),
        "time": parse_cell(0, lambda cell: cell.texts[1].strip()),
    }
