"""Test HTML parsing on synthetic, deliberately malformed markup."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from downrange.sources.html_markup import read_tables, read_title
from tests.support import plain_html

WELL_FORMED_FRAGMENTS = [
    *(
        "<table><tr>",
        "</table>",
        "<tr>",
        "<TD>",
        "</td>",
        "<th a='>'>",
        "</th>",
        "<a href=/x>",
    ),
    *(
        "</a>",
        "<i>",
        "</i>",
        "<br/>",
        "<!-- <td> -->",
        "<script><td></script>",
        "x",
        " ",
        "&amp;",
    ),
]
MALFORMED_FRAGMENTS = ["<", "</", "<!", "<![", "<!--", "<a b='", "=", "&#", "9" * 5000]
MALFORMED_FRAGMENTS += ["<script>", "<title>"]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(WELL_FORMED_FRAGMENTS), max_size=40))
def test_cells_match_stdlib_parser_tree(fragments):
    html = "<table><tr>" + "".join(fragments)
    actual = [
        [
            [(cell.tag, cell.text_nodes(), cell.sole_text()) for cell in row]
            for row in table.rows
        ]
        for table in read_tables(html)
    ]
    assert actual == [
        [
            [(c.tag, c.texts, c.sole_text) for c in row.own("td", "th")]
            for row in table.own("tr")
        ]
        for table in plain_html.parse_html(html).all("table")
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(WELL_FORMED_FRAGMENTS + MALFORMED_FRAGMENTS)
        | st.text(max_size=3),
        max_size=30,
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    read_tables("".join(fragments))
    read_title("".join(fragments))


@pytest.mark.parametrize(
    ("html", "title"),
    [
        ("<TITLE lang=en> a &amp;<!-- b --> c\n</TITLE><title>d</title>", " a & c\n"),
        ("<title>cut &lt;", "cut <"),
        ("<title></title>", ""),
        ("<!-- <title>a</title> --><titles>b</titles>", None),
        (None, None),
    ],
)
def test_read_title_returns_text_of_first_title_element(html, title):
    assert read_title(html) == title


@pytest.mark.parametrize("cut", ["<a href='x", "<!-- <td>y", "</t", "<!DOC"])
def test_truncated_markup_is_not_parsed_as_text(cut):
    ((cell,),) = read_tables(f"<table><tr><td>x{cut}")[0].rows
    assert cell.text_nodes() == ["x"]


@pytest.mark.parametrize(
    "piece", ["<b>", "<b></i>", "<table><tr><td>", "<a ", "<!--", "< ", "<p><tr>"]
)
def test_repeated_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    cell = read_tables("<table><tr><td>" + piece * 50_000)[0].rows[0][0]
    cell.text_nodes()
    cell.sole_text()
    assert time.process_time() - start_time < 10


def test_deeply_nested_header_cell_text_is_preserved():
    ((header_cell, data_cell),) = read_tables(f"<table><tr><th>{'<b>' * 2000}7<td>x")[
        0
    ].rows
    assert (header_cell.sole_text(), data_cell.sole_text()) == ("7", "x")
