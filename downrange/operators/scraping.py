"""Extract tables, rows, header names and launch records from HTML pages.

Only HTML parsing runs in Python. Everything here is a column expression over the nested result,
and nothing shuffles unless its docstring says so. Other page columns are passed through.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downrange.functions.text import (
    empty_to_null,
    extract_first_match,
    is_digits,
    strip,
)
from downrange.sources.html_pages import CELL_EXTRACTORS, parse_tables

# CSS class of the launch tables, and 0-based index of the table that supplies the column names.
LAUNCH_TABLE_CLASS = "wikitable plainrowheaders collapsible"
HEADER_TABLE_INDEX = 2

# Position of each value among the nine td cells of a launch row.
DATA_CELLS = 9
DATE_CELL, BOOSTER_CELL, MASS_CELL = 0, 1, 4
LINKED_CELLS = {"launch_site": 2, "payload": 3, "orbit": 5, "customer": 6}
STATUS_CELLS = {"launch_outcome": 7, "booster_landing": 8}

# Columns of a scraped record, in order, mapped to their CSV headers.
SCRAPED_HEADERS = {
    "flight_no": "Flight No.",
    "launch_site": "Launch site",
    "payload": "Payload",
    "payload_mass": "Payload mass",
    "orbit": "Orbit",
    "customer": "Customer",
    "launch_outcome": "Launch outcome",
    "version_booster": "Version Booster",
    "booster_landing": "Booster landing",
    "date": "Date",
    "time": "Time",
}

ROW_KEY = ("page_id", "table_idx", "row_idx")


def parse_html_tables(
    pages: DataFrame,
    cell_fields: Sequence[str] = tuple(CELL_EXTRACTORS),
    index: int | None = None,
    css_class: str | None = None,
) -> DataFrame:
    """Return one row per table, with ``table_idx``, ``css_class`` and ``rows`` of cells.

    Each cell has the requested ``cell_fields``. ``index`` and ``css_class`` filter as in
    ``select_tables``, but are pushed down so they apply before any cell is read.
    """
    parsed = parse_tables(pages, cell_fields, index, css_class)
    tables = parsed.select("*", F.posexplode("tables").alias("table_idx", "table"))
    return select_tables(
        tables.select("*", "table.*").drop("tables", "table"), index, css_class
    )


def select_tables(
    tables: DataFrame, index: int | None = None, css_class: str | None = None
) -> DataFrame:
    """Filter tables by position on the page and/or by exact class attribute."""
    if index is not None:
        tables = tables.filter(F.col("table_idx") == index)
    if css_class is not None:
        tables = tables.filter(F.col("css_class") == css_class)
    return tables


def explode_table_rows(tables: DataFrame) -> DataFrame:
    """Return one row per tr, with ``row_idx`` and ``cells``. Ignores rowspan and colspan."""
    return tables.select("*", F.posexplode("rows").alias("row_idx", "cells")).drop(
        "rows"
    )


def filter_cells_by_tag(cells: Column, tag: str) -> Column:
    """Return a row's cells with the given tag ('th' or 'td')."""
    return F.filter(cells, lambda cell: cell["tag"] == tag)


def get_row_header(cells: Column) -> Column:
    """Return a row's first th cell, or null if it has none."""
    return F.get(filter_cells_by_tag(cells, "th"), 0)


def parse_row_header_number(cells: Column) -> Column:
    """Return the digits in the row header, or null if it contains anything else."""
    return extract_first_match(
        get_row_header(cells)["sole_text"], r"(?U)\A\s*([0-9]+)\s*\z"
    )


def has_mixed_heading(cells: Column) -> Column:
    """Tell whether a row has a heading without a sole text, as with a footnoted number."""
    header = get_row_header(cells)
    return header.isNotNull() & header["sole_text"].isNull()


def numbered_rows(rows: DataFrame, carry: bool = False) -> DataFrame:
    """Keep rows with a numeric row header, and add that number as ``flight_no``.

    With ``carry``, rows with a mixed-content header are forward-filled from the previous row on the
    same page and flagged in ``carried``. This requires a shuffle, partitioned by page.
    """
    flight_no = parse_row_header_number(F.col("cells"))
    if carry:
        rows = rows.withColumn("carried", has_mixed_heading(F.col("cells")))
        # An empty string is the sentinel for 'no number', because null means 'forward-fill'.
        fill_source = F.when(~F.col("carried"), F.coalesce(flight_no, F.lit("")))
        page_window = Window.partitionBy("page_id").orderBy("table_idx", "row_idx")
        flight_no = empty_to_null(
            F.last(fill_source, ignorenulls=True).over(page_window)
        )
    return rows.withColumn("flight_no", flight_no).filter(
        F.col("flight_no").isNotNull()
    )


def extract_header_names(rows: Column) -> Column:
    """Return the name of each th in a table's ``rows``, or null if it is blank or all digits."""
    headers = filter_cells_by_tag(F.flatten(rows), "th")
    names = F.transform(
        headers, lambda cell: strip(F.array_join(cell["header_parts"], " "))
    )
    return F.transform(
        names, lambda name: F.when((name != "") & ~is_digits(name), name)
    )


def extract_date_time(rows: DataFrame, index: int = DATE_CELL) -> DataFrame:
    """Add ``date`` (outer commas trimmed) and ``time`` from the first two text nodes, stripped."""
    date, time = (
        strip(F.get(_data_cell(index)["text_nodes"], node_idx)) for node_idx in (0, 1)
    )
    return rows.withColumns({"date": F.btrim(date, F.lit(",")), "time": time})


def extract_version(rows: DataFrame, index: int = BOOSTER_CELL) -> DataFrame:
    """Add ``version_booster`` from all but the last even-indexed text node, else the link text."""
    cell = _data_cell(index)
    nodes = cell["text_nodes"]
    version_parts = F.filter(nodes, lambda _, i: (i % 2 == 0) & (i + 2 < F.size(nodes)))
    version = F.coalesce(
        empty_to_null(F.array_join(version_parts, "")), cell["link_text"]
    )
    return rows.withColumn("version_booster", version)


def extract_link_text(
    rows: DataFrame, cells: Mapping[str, int] = LINKED_CELLS
) -> DataFrame:
    """Add a column per entry of ``cells`` with the text of that cell's first link."""
    return rows.withColumns(
        {name: _data_cell(index)["link_text"] for name, index in cells.items()}
    )


def extract_mass(rows: DataFrame, index: int = MASS_CELL) -> DataFrame:
    """Add ``payload_mass``: the text through 'kg', else its first character, or '0' if blank."""
    text = strip(_data_cell(index)["text_nfkd"])
    mass_text = F.regexp_extract(text, r"(?s)\A(?:.*?kg|.)", 0)
    return rows.withColumn("payload_mass", F.regexp_replace(mass_text, r"\A\z", "0"))


def extract_status(
    rows: DataFrame, cells: Mapping[str, int] = STATUS_CELLS
) -> DataFrame:
    """Add a column per entry of ``cells`` with that cell's first text node, unstripped."""
    return rows.withColumns(
        {
            name: F.get(_data_cell(index)["text_nodes"], 0)
            for name, index in cells.items()
        }
    )


def extract_launch_table_rows(
    pages: DataFrame, cell_fields: Sequence[str]
) -> DataFrame:
    """Return every row of the pages' launch tables."""
    return explode_table_rows(
        parse_html_tables(pages, cell_fields, css_class=LAUNCH_TABLE_CLASS)
    )


def scrape_launch_records(pages: DataFrame) -> DataFrame:
    """Return one launch record per numbered launch table row, with scraped values as strings."""
    page_columns = [name for name in pages.columns if name not in ("page_id", "html")]
    return (
        extract_launch_table_rows(
            pages, ["tag", "text_nodes", "sole_text", "link_text", "text_nfkd"]
        )
        .transform(numbered_rows)
        .transform(extract_date_time)
        .transform(extract_version)
        .transform(extract_link_text)
        .transform(extract_mass)
        .transform(extract_status)
        .select(*ROW_KEY, *page_columns, *SCRAPED_HEADERS)
    )


def _data_cell(index: int) -> Column:
    return F.get(filter_cells_by_tag(F.col("cells"), "td"), index)
