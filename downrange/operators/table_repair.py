"""Fault-tolerant launch table parser for pages that the strict scraper misreads.

The strict scraper relies on a table's exact CSS class, a plain flight number and each cell's
position and markup. This parser works from the visible content instead:

* A table is selected if it has the launch table CSS classes in any order, or a header that names
  most of the expected columns. Tables of planned launches are always excluded.
* Columns are mapped from the header, allowing for reordered, renamed and missing columns.
* Spans are expanded, and rows with too few or too many cells are realigned using the page's valid
  rows (see ``cell_looks`` and ``html_grid``). Ambiguous values are set to null rather than guessed.
* Footnotes, links and stray markup are ignored, and dates, masses and outcomes become typed values.

Each page stays in one row with its cells as nested arrays, so every step is a column expression
and none needs a shuffle. Python is only used for HTML parsing and cell placement, which has to run
row by row.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from downrange.functions.dates import to_utc_timestamp_from_parts, parse_leading_date
from downrange.functions.text import (
    empty_to_null,
    extract_first_match,
    map_literal,
    matches_fully,
)
from downrange.operators.cell_looks import (
    NEUTRAL_SCORE,
    ColumnPattern,
    build_column_profiles,
    score_texts,
)
from downrange.operators.scraping import LAUNCH_TABLE_CLASS, ROW_KEY
from downrange.runtime import with_column_evaluated_once
from downrange.sources.html_grid import Cell, ScoreFn, place_cells
from downrange.sources.html_pages import parse_tables

# The nine data columns in their default order, each with a regex matching its header aliases.
_HEADER_PATTERNS = {
    "date": r"date|time|^when",
    "booster": r"version|vehicle|rocket|^booster$",
    "site": r"site|\bpad\b|^from$|^where|location",
    "payload": r"^(?:\w+ )?(?:payload|mission|cargo|satellite|spacecraft)(?:s|\(s\))?$",
    "mass": r"mass|weight",
    "orbit": r"orbit|destination",
    "customer": r"customer|buyer|client|operator|owner",
    "outcome": r"^(?:launch |mission )?(?:outcome|result|status)",
    "landing": r"landing|recovery",
}
_KNOWN_HEADER_PATTERNS = _HEADER_PATTERNS | {
    "remarks": r"remark|note|comment|ref|source"
}

# Placeholder name for the flight number column and any column with an unrecognized header.
_UNKNOWN_COLUMN = ""
_COLUMNS = [*_KNOWN_HEADER_PATTERNS, _UNKNOWN_COLUMN]

_FOOTNOTE_PATTERN = r"(?U)\[(?:[a-z]+ )?\w{1,3}\]"
_MISSING_VALUE_PATTERN = r"(?i)|[-–—?]|n/a|tb[ad]|unknown|undisclosed|classified"

# Maximum rowspan and colspan allowed by HTML.
_MOST_ROWS, _MOST_COLUMNS = 65534, 1000

_KG_PER_UNIT = {"kg": 1.0, "t": 1000.0, "lb": 0.45359237}
_NUMBER_PATTERN = r"\d[\d,]*(?:\.\d+)?"
_MASS_PATTERN = rf"(?i)^(~)? ?({_NUMBER_PATTERN})(?: ?[-–] ?({_NUMBER_PATTERN}))? ?({'|'.join(_KG_PER_UNIT)})\b"

# Expected value patterns for some columns, independent of page-specific wording.
_OUTCOME_PATTERN = r"(?i)(?:partial )?(?:success|failure)"
_VALUE_PATTERNS = {
    "date": ColumnPattern(
        r"\d{4}-\d\d-|\d\d?[ .]\w+[ .]\d{4}|[A-Za-z]+\.? \d\d?, \d{4}", is_usual=True
    ),
    "mass": ColumnPattern(_MASS_PATTERN, is_usual=True),
    "orbit": ColumnPattern(r"(?:[GHLM]EO|GTO|SSO)\b"),
    "outcome": ColumnPattern(_OUTCOME_PATTERN + "$"),
    "landing": ColumnPattern(_OUTCOME_PATTERN),
}

_ALIGNED_ROWS_SCHEMA = (
    "array<struct<table: int, row_idx: int, texts: array<string>, repairs: array<string>,"
    " is_sound: boolean, ambiguous: boolean>>"
)

# An Arrow array of this nested type takes kilobytes even when empty, so pages are batched.
_PAGES_PER_ARRAY = 64


def recover_launches(pages: DataFrame) -> DataFrame:
    """Return one record per numbered row of the pages' launch tables, without a shuffle.

    Mass ranges are reduced to their midpoint; ``mass_is_estimate`` flags ranges and approximations.
    Empty cells and placeholders such as 'N/A' become null. ``repairs`` lists the row's structural
    issues, and ``ambiguous`` flags rows with values omitted because their column is uncertain.
    """
    rows_df = _extract_numbered_rows(_with_aligned_rows(_parse_launch_tables(pages)))
    cells = {name: F.col("cells")[name] for name in _HEADER_PATTERNS}
    launch_time = extract_first_match(cells["date"], r"(\d\d:\d\d(?::\d\d)?)")
    return rows_df.withColumn("launch_date", parse_leading_date(cells["date"])).select(
        *ROW_KEY,
        "flight_no",
        "launch_date",
        to_utc_timestamp_from_parts(F.col("launch_date"), launch_time).alias(
            "launched_at"
        ),
        extract_first_match(cells["booster"], r"^(.*[\p{L}\d])").alias(
            "booster_version"
        ),
        extract_first_match(cells["booster"], r"\n(.+)").alias("booster_serial"),
        _first_line(cells["site"]).alias("launch_site"),
        _join_lines(cells["payload"]).alias("payload"),
        *_parse_mass(cells["mass"]),
        _strip_remark(cells["orbit"]).alias("orbit"),
        _join_lines(cells["customer"]).alias("customer"),
        F.lower(_first_line(cells["outcome"])).alias("launch_outcome"),
        F.lower(_strip_remark(cells["landing"])).alias("landing_outcome"),
        F.lower(extract_first_match(cells["landing"], r"\(([^)]+)\)")).alias(
            "landing_place"
        ),
        "repairs",
        "ambiguous",
    )


def _parse_launch_tables(pages: DataFrame) -> DataFrame:
    """Return the launch ``tables`` for each page_id, with column names resolved and cells cleaned."""
    default_columns = F.lit(list(_HEADER_PATTERNS))
    required_classes = F.lit(LAUNCH_TABLE_CLASS.split())

    def with_header(table: Column, table_idx: Column) -> Column:
        first_row = F.get(table.rows, 0)
        header = F.when(F.forall(first_row, lambda cell: cell.tag == "th"), first_row)
        titles = F.transform(
            header, lambda cell: F.translate(_clean_cell_lines(cell), "\n", " ")
        )
        colspans = F.transform(
            header, lambda cell: _parse_span(cell.colspan, _MOST_COLUMNS)
        )
        expanded_names = F.flatten(
            F.zip_with(
                F.transform(titles, _match_column_name), colspans, F.array_repeat
            )
        )
        column_names = F.coalesce(
            F.filter(expanded_names, lambda _, idx: idx > 0), F.array()
        )
        return _record(table=table, table_idx=table_idx, named=column_names)

    def is_launch_table(candidate: Column) -> Column:
        css_classes = F.split(
            F.coalesce(candidate.table.css_class, F.lit("")), r"(?U)\s+"
        )
        has_class = F.size(F.array_except(required_classes, css_classes)) == 0
        has_header = 2 * F.size(
            F.array_intersect(candidate.named, default_columns)
        ) > len(_HEADER_PATTERNS)
        return ~F.array_contains(css_classes, "planned") & (has_class | has_header)

    def normalize_table(candidate: Column) -> Column:
        table = candidate.table
        is_headerless = F.size(candidate.named) == 0
        # If all recognized headers are in their default positions, assume the unrecognized ones are too.
        matches = F.zip_with(
            candidate.named,
            default_columns,
            lambda name, expected: name.isin(_UNKNOWN_COLUMN, expected),
        )
        has_default_order = is_headerless | (
            (F.size(candidate.named) == len(_HEADER_PATTERNS)) & F.array_min(matches)
        )
        has_class_mismatch = ~table.css_class.eqNullSafe(LAUNCH_TABLE_CLASS)
        faults = F.array(
            F.when(has_class_mismatch, "table_class"),
            F.when(~has_default_order, "column_order"),
        )

        def get_row_header(row: Column, row_idx: Column) -> Column:
            return F.when(
                (F.get(row, 0).tag == "th") & (is_headerless | (row_idx > 0)), row[0]
            )

        return _record(
            table_idx=candidate.table_idx,
            columns=F.array_prepend(
                F.when(has_default_order, default_columns).otherwise(candidate.named),
                _UNKNOWN_COLUMN,
            ),
            faults=F.array_compact(faults),
            headings=F.transform(table.rows, get_row_header),
            rows=F.transform(table.rows, lambda row: F.transform(row, _cell)),
        )

    parsed_df = parse_tables(
        pages, ["tag", "sole_text", "shown_text", "rowspan", "colspan"]
    )
    launch_tables = F.transform(
        F.filter(F.transform("tables", with_header), is_launch_table), normalize_table
    )
    return parsed_df.select("page_id", launch_tables.alias("tables"))


def _with_aligned_rows(pages: DataFrame) -> DataFrame:
    """Add the data ``rows`` of all tables, using each page's valid rows to realign malformed ones."""

    @F.arrow_udf(row_type := DataType.fromDDL(_ALIGNED_ROWS_SCHEMA))
    def align_rows(tables: pa.Array, scores: pa.Array) -> pa.Array:
        # Cells use far more memory as Python objects, so deserialize only one page at a time.
        aligned_pages = (
            _place_page(page_tables.as_py(), page_scores.as_py())
            for page_tables, page_scores in zip(tables, scores)
        )
        batches = (
            islice(aligned_pages, _PAGES_PER_ARRAY)
            for _ in range(0, len(tables), _PAGES_PER_ARRAY)
        )
        arrow_type = to_arrow_type(row_type)
        return pa.concat_arrays(
            [pa.array(list(map(list, batch)), arrow_type) for batch in batches]
        )

    def label_texts(row: Column) -> Column:
        column_names = F.col("tables")[row.table].columns
        return F.zip_with(
            column_names,
            row.texts,
            lambda name, text: _record(name=empty_to_null(name), text=text),
        )

    def get_source_texts(row: Column) -> Column:
        return F.col("tables")[row.table].rows[row.row_idx].text

    initial_rows = F.col("plain")
    valid_rows = F.filter("plain", lambda row: row.is_sound)
    malformed_texts = F.flatten(
        F.transform(F.filter(initial_rows, lambda row: ~row.is_sound), get_source_texts)
    )
    has_malformed_rows = F.exists(initial_rows, lambda row: ~row.is_sound)
    intermediate_columns = {
        "plain": align_rows("tables", F.lit(None).cast("string")),
        "examples": F.when(
            has_malformed_rows, F.flatten(F.transform(valid_rows, label_texts))
        ),
        "looks": build_column_profiles(F.col("examples"), _COLUMNS),
        "scores": score_texts(
            F.array_distinct(F.array_compact(malformed_texts)),
            F.col("looks"),
            _VALUE_PATTERNS,
        ),
    }
    for name, expr in intermediate_columns.items():
        pages = with_column_evaluated_once(pages, name, expr)
    realigned_rows = align_rows(F.when(has_malformed_rows, F.col("tables")), "scores")
    return pages.withColumn(
        "rows", F.when(has_malformed_rows, realigned_rows).otherwise(initial_rows)
    )


def _place_page(
    tables: list[dict] | None, scored: list[dict] | None
) -> Iterator[tuple]:
    scores = {
        cell["text"]: dict(zip(_COLUMNS, cell["scores"])) for cell in scored or ()
    }

    def make_score_fn(columns: list[str]) -> ScoreFn:
        return lambda text, column_idx: (
            scores[text][columns[column_idx]] if text in scores else NEUTRAL_SCORE
        )

    for table_position, table in enumerate(tables or ()):
        rows = [[Cell(**cell) for cell in row] for row in table["rows"]]
        is_data_row, columns = list(map(bool, table["headings"])), table["columns"]
        score_fn = None if scored is None else make_score_fn(columns)
        yield from (
            (table_position, *row)
            for row in place_cells(rows, is_data_row, len(columns), score_fn)
        )


def _extract_numbered_rows(pages: DataFrame) -> DataFrame:
    """Return one row per aligned row with a flight number, with ``cells`` holding its text by column."""

    def build_row_struct(row: Column) -> Column:
        table = F.col("tables")[row.table]
        row_header = table.headings[row.row_idx]
        is_plain_number = matches_fully(
            row_header.sole_text, r"(?U)\s*[0-9]+\s*"
        ).eqNullSafe(True)
        flight_no_repair = F.array_compact(
            F.array(F.when(~is_plain_number, "flight_number"))
        )
        column_indices = {
            name: F.array_position(table.columns, name).cast("int") - 1
            for name in _HEADER_PATTERNS
        }
        return _record(
            table_idx=table.table_idx,
            row_idx=row.row_idx,
            flight_no=_clean_cell_lines(row_header),
            cells=_record(
                **{name: F.get(row.texts, idx) for name, idx in column_indices.items()}
            ),
            repairs=F.concat(table.faults, flight_no_repair, row.repairs),
            ambiguous=row.ambiguous,
        )

    rows_df = pages.select("page_id", F.inline(F.transform("rows", build_row_struct)))
    return rows_df.where(matches_fully(F.col("flight_no"), "[0-9]+[a-z]?"))


def _match_column_name(title: Column) -> Column:
    matches = (
        F.when(title.rlike(f"(?iU){pattern}"), name)
        for name, pattern in _KNOWN_HEADER_PATTERNS.items()
    )
    return F.coalesce(*matches, F.lit(_UNKNOWN_COLUMN))


def _cell(cell: Column) -> Column:
    value = extract_first_match(
        _clean_cell_lines(cell), rf"(?s)\A(?!(?:{_MISSING_VALUE_PATTERN})\z)(.*)"
    )
    n_rows = _parse_span(cell.rowspan, _MOST_ROWS)
    n_columns = _parse_span(cell.colspan, _MOST_COLUMNS)
    return _record(text=value, n_rows=n_rows, n_columns=n_columns)


def _clean_cell_lines(cell: Column) -> Column:
    """Return a cell's text with footnotes, blank lines and extra whitespace removed."""
    without_footnotes = F.regexp_replace(cell.shown_text, _FOOTNOTE_PATTERN, "")
    single_spaced = F.regexp_replace(without_footnotes, r"(?U)[^\S\n]+", " ")
    return F.btrim(F.regexp_replace(single_spaced, r" ?\n[ \n]*", "\n"), F.lit(" \n"))


def _parse_span(attribute: Column, max_span: int) -> Column:
    """Parse a rowspan or colspan, capped at ``max_span``. Default to 1 if it is not a positive integer."""
    digits = extract_first_match(attribute, r"(?U)\A\s*0*([1-9][0-9]{0,5})[0-9]*\s*\z")
    return F.least(F.coalesce(digits.cast("int"), F.lit(1)), F.lit(max_span))


def _record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _parse_mass(text: Column) -> list[Column]:
    approx_marker, low, high, unit = (
        F.regexp_extract(text, _MASS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    low, high = (
        F.replace(number, F.lit(",")).try_cast("double") for number in (low, high)
    )
    mass_kg = (
        (low + F.coalesce(high, low)) / 2 * map_literal(_KG_PER_UNIT)[F.lower(unit)]
    )
    is_estimate = F.when(low.isNotNull(), (approx_marker != "") | high.isNotNull())
    return [mass_kg.alias("mass_kg"), is_estimate.alias("mass_is_estimate")]


def _strip_remark(text: Column) -> Column:
    return extract_first_match(text, r"^([^(\n]*[^(,\s])")


def _first_line(text: Column) -> Column:
    return extract_first_match(text, r"^(.*[^,\s])")


def _join_lines(text: Column) -> Column:
    return empty_to_null(F.translate(text, "\n", " "))
