"""Parse a column of HTML pages into nested columns, parsing each page once on the executors."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from downrange.runtime import configure_arrow_batch_size, spread, extend_schema
from downrange.sources.html_markup import Element, read_tables, read_title

_PAGES_PER_BATCH = 64

# Header names exclude the first line break, then the first link, then the first footnote.
_HEADER_IGNORED_TAGS = ("br", "a", "sup")

# Elements whose text is not part of a cell's value.
_NON_CONTENT_TAGS = ("sup", "table", "script", "style")


def _link_text(cell: Element) -> str | None:
    link = cell.find("a")
    return link.sole_text() if link else None


def _text_nfkd(cell: Element) -> str:
    return unicodedata.normalize("NFKD", "".join(cell.text_nodes()))


def _visible_text(cell: Element) -> str:
    """Return the cell text without non-content elements. Only ``<br>`` produces a newline."""
    elements = (node for node in cell.descendants() if not isinstance(node, str))
    excluded = {element for element in elements if element.tag in _NON_CONTENT_TAGS}
    fragments = (
        node.replace("\n", " ") if isinstance(node, str) else "\n" * (node.tag == "br")
        for node in cell.descendants(without=excluded)
    )
    return unicodedata.normalize("NFKC", "".join(fragments))


def _header_parts(cell: Element) -> list[str] | None:
    if cell.tag != "th":
        return None
    excluded = []
    for tag in _HEADER_IGNORED_TAGS:
        excluded.append(cell.find(tag, without=excluded))
    return [
        child if isinstance(child, str) else "".join(child.text_nodes(without=excluded))
        for child in cell.children
        if child not in excluded
    ]


# Cell fields that a job can request, as name -> (Spark SQL type, extractor function).
CELL_EXTRACTORS: dict[str, tuple[str, Callable[[Element], object]]] = {
    "tag": ("string", lambda cell: cell.tag),
    "text_nodes": ("array<string>", Element.text_nodes),
    "sole_text": ("string", Element.sole_text),
    "link_text": ("string", _link_text),
    "text_nfkd": ("string", _text_nfkd),
    "header_parts": ("array<string>", _header_parts),
    "shown_text": ("string", _visible_text),
    "rowspan": ("string", lambda cell: cell.attribute("rowspan")),
    "colspan": ("string", lambda cell: cell.attribute("colspan")),
}


def parse_titles(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``title``: the text of the first title element, or null if absent."""
    return map_html_column(pages, "title", "string", read_title)


def parse_tables(
    pages: DataFrame,
    cell_fields: Sequence[str],
    index: int | None = None,
    css_class: str | None = None,
) -> DataFrame:
    """Replace ``html`` with ``tables``, an array of structs with ``css_class`` and ``rows``.

    Each row is an array of cells, and each cell is a struct of the ``CELL_EXTRACTORS`` fields named
    in ``cell_fields``. Spark cannot prune columns inside a Python task, so jobs request only the
    fields they need and select tables by ``index`` or ``css_class``. Unselected tables keep their
    position in the array, with null ``rows``.
    """
    extractors = [CELL_EXTRACTORS[field][1] for field in cell_fields]
    cell_type = ", ".join(
        f"{field}: {CELL_EXTRACTORS[field][0]}" for field in cell_fields
    )

    def extract_row(cells: list[Element]) -> list[tuple]:
        return [tuple([extract(cell) for extract in extractors]) for cell in cells]

    def extract_tables(html: str | None) -> list[tuple]:
        tables = []
        for table_index, (table_class, rows) in enumerate(read_tables(html)):
            is_selected = index in (None, table_index) and css_class in (
                None,
                table_class,
            )
            tables.append(
                (table_class, list(map(extract_row, rows)) if is_selected else None)
            )
        return tables

    table_type = f"struct<css_class: string, rows: array<array<struct<{cell_type}>>>>"
    return map_html_column(pages, "tables", f"array<{table_type}>", extract_tables)


def map_html_column(
    pages: DataFrame,
    output_col: str,
    sql_type: str,
    parse: Callable[[str | None], object],
) -> DataFrame:
    """Replace ``html`` with ``output_col``, the result of applying ``parse`` to each page."""
    schema = extend_schema(pages.drop("html").schema, f"{output_col} {sql_type}")
    arrow_type = to_arrow_type(schema[output_col].dataType)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                values = pa.array(
                    [parse(html) for html in chunk["html"].to_pylist()], arrow_type
                )
                yield chunk.drop_columns("html").append_column(output_col, values)

    configure_arrow_batch_size(pages.sparkSession)
    return spread(pages).mapInArrow(parse_batches, schema)
