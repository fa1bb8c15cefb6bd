"""Parse CSV records from files in storage or from text held in a DataFrame column.

Spark's CSV reader reads a file with quoted line breaks in a single task, requires one schema for
all files and does not expose a record's field count. Large files are therefore split into
record-aligned parts, which tasks parse with the standard library's reader. Type casting is left to
column expressions.
"""

import csv
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from downrange.functions.text import column
from downrange.runtime import spread, extend_schema
from downrange.sources.file_parts import (
    BlockTransition,
    summarize_record_ends,
    scan_parts,
)

_RECORD_SCHEMA = (
    "record_no bigint, fields array<string>, header array<string>, width int"
)
_POSITION_COLUMN_PREFIX = "position of "
_RECORDS_PER_BATCH = 8192
_BYTE_ORDER_MARK = "\ufeff"
_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'
_LINE_PATTERN = re.compile(r"[^\n]+\n?|\n")

# Only LF and CRLF terminate a line, but csv.reader also treats a lone CR as a terminator. During
# parsing, lone CRs are replaced with a surrogate, which cannot occur in valid UTF-8 text.
_LONE_CR_PLACEHOLDER = "\ud80d"


@dataclass(frozen=True)
class CsvGrammar:
    """Detects CSV record boundaries. The state is whether the parser is inside a quoted value.

    An even-length run of quotes never changes the state. An odd-length run at the start of a field
    toggles it. Anywhere else, an odd-length run closes the value or is literal, as in ``5" pipe``.
    """

    delimiter: str = ","
    separator = "\n"

    def __post_init__(self):
        if len(self.delimiter.encode()) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                "the delimiter must be one ASCII character, no quote or line break"
            )

    def begin(self, head: bytes) -> tuple[str, bool]:
        """Return the layout name and the initial state, which is outside quotes."""
        return "csv", False

    def summarize(self, block: bytes) -> list[list]:
        """Return the transitions for a block of whole lines, starting outside and inside quotes."""
        data = np.frombuffer(block, np.uint8)
        quotes = np.flatnonzero(data == _QUOTE)
        line_feeds = np.flatnonzero(data == _LINE_FEED)
        run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
        # Index -1 wraps to the block's final line feed, a proxy for the one preceding the block.
        is_toggle = np.isin(data[odd_runs - 1], (ord(self.delimiter), _LINE_FEED))
        last_reset = np.maximum.accumulate(
            np.append(0, np.arange(1, len(odd_runs) + 1) * ~is_toggle)
        )

        n_runs = np.searchsorted(odd_runs, line_feeds)
        line_lengths = np.diff(line_feeds, prepend=-1) - 1
        is_blank = (line_lengths == 0) | (
            (line_lengths == 1) & (data[line_feeds - 1] == _RETURN)
        )
        toggled = (n_runs - last_reset[n_runs]) % 2 == 1
        never_reset = last_reset[n_runs] == 0
        return [
            [
                bool(in_quotes[-1]),
                *summarize_record_ends(line_feeds[~in_quotes & ~is_blank] + 1),
            ]
            for in_quotes in (toggled, toggled ^ never_reset)
        ]

    def cross(self, summary: list[list], state: bool) -> BlockTransition:
        """Return the transition for a block that starts in ``state``."""
        return BlockTransition(*summary[state])


def scan_csv_parts(
    spark: SparkSession, path: str, delimiter: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Read the CSV files at ``path`` as rows of file_id, path, records_before and content.

    A large file produces multiple rows. Each ``content`` is a standalone CSV document: the file's
    header followed by the records from offset ``records_before``. ``file_id`` is a hash of the
    path, so it is stable across loads. ``encoding`` must be 'UTF-8' or 'ISO-8859-1'.
    """
    if encoding.upper() not in ("UTF-8", "ISO-8859-1"):
        raise ValueError(f"cannot split files in the encoding {encoding}")
    parts = scan_parts(spark, path, CsvGrammar(delimiter))
    opens_file = F.col("opens_file")
    data = F.col("data")
    headers = parts.filter(opens_file & ~F.col("closes_file")).select(
        "path", data.alias("header")
    )
    body_parts = parts.filter(~opens_file).join(headers, "path")
    parts_with_header = body_parts.withColumn("data", F.concat("header", data)).drop(
        "header"
    )

    error_message = F.concat(
        F.lit("a record is too long, or a quote never closes, in "), "path"
    )
    is_utf8 = encoding.upper() == "UTF-8"
    text = (
        F.make_valid_utf8(data.cast("string")) if is_utf8 else F.decode(data, encoding)
    )
    return parts_with_header.unionByName(parts.filter(opens_file)).select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.greatest(F.col("records_before") - 1, F.lit(0)).alias("records_before"),
        F.when(F.col("is_cut"), F.raise_error(error_message))
        .otherwise(text)
        .alias("content"),
    )


def parse_csv_records(
    files: DataFrame, names: Sequence[str] = (), with_header_row: bool = False
) -> DataFrame:
    """Explode ``content`` into one row per record, with a 1-based ``record_no`` and ``fields``.

    Only a file's first record carries the ``header``. Every record has the header's ``width`` and
    the position columns that ``header_position`` and ``get_field_by_name`` use to look up ``names``.

    A byte order mark and blank lines are ignored, and null or empty content yields no records. With
    ``with_header_row``, the header is emitted as record 0, so header-only files are not dropped.
    Record numbers are continuous across the parts of a file from ``scan_csv_parts``.
    """
    if "records_before" not in files.columns:
        files = files.withColumn("records_before", F.lit(0))
    schema = extend_schema(
        files.drop("content", "records_before").schema, _RECORD_SCHEMA
    )
    for name in names:
        schema.add(_POSITION_COLUMN_PREFIX + name, IntegerType())
    records = spread(files).mapInArrow(
        lambda batches: _parse_file_batches(batches, names), schema
    )
    return records if with_header_row else records.filter(F.col("record_no") > 0)


def header_position(name: str) -> Column:
    """Return the 1-based position of ``name`` in the record's header, or 0 if it is missing."""
    return column(_POSITION_COLUMN_PREFIX + name)


def get_field_by_name(name: str) -> Column:
    """Return the record's value for the header column ``name``, or null if it is missing."""
    return F.get("fields", header_position(name) - 1)


def column_names(parts: DataFrame, delimiter: str = ",") -> list[str]:
    """List the column names of all files from ``scan_csv_parts``, in order of first occurrence."""

    @F.arrow_udf("array<string>")
    def parse_header(contents: pa.Array) -> pa.Array:
        headers = (
            next(_read_records(text, delimiter), []) for text in contents.to_pylist()
        )
        return pa.array(
            [_make_unique_column_names(header) for header in headers],
            pa.list_(pa.string()),
        )

    first_parts = parts.filter(F.col("records_before") == 0)
    occurrences = first_parts.select(
        "path", F.posexplode(parse_header("content")).alias("place", "name")
    )
    first_seen = occurrences.groupBy("name").agg(
        F.min(F.struct("path", "place")).alias("first")
    )
    return [row.name for row in sorted(first_seen.collect(), key=lambda row: row.first)]


def parse_csv_columns(
    parts: DataFrame, names: Sequence[str], delimiter: str = ",", required: bool = True
) -> DataFrame:
    """Return path, record_no, the ``fields`` selected by ``names``, and ``n_surplus`` per record.

    ``n_surplus`` is the record's field count minus the header's. Missing fields and columns become
    empty strings, except that a file missing any of ``names`` raises an error if ``required``.
    """

    def parse_part(part: dict) -> Iterator[pa.RecordBatch]:
        records = _read_records(part["content"], delimiter)
        record_no = part["records_before"] + 1
        positions = {
            name: i
            for i, name in enumerate(_make_unique_column_names(next(records, [])))
        }
        if (
            required
            and positions
            and (missing := [name for name in names if name not in positions])
        ):
            raise ValueError(f"{part['path']} lacks the columns {missing}")
        selected = np.array(
            [positions.get(name, np.iinfo(np.int32).max) for name in names], np.int64
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            field_lists = pa.array(chunk, pa.list_(pa.string()))
            starts = field_lists.offsets.to_numpy()[:-1]
            widths = field_lists.value_lengths().to_numpy()
            indices = np.ma.array(
                starts[:, None] + selected, mask=selected >= widths[:, None]
            )
            values = field_lists.values.take(pa.array(indices.ravel())).fill_null("")
            yield pa.record_batch(
                {
                    "path": pa.repeat(part["path"], len(chunk)),
                    "record_no": record_no + np.arange(len(chunk)),
                    "fields": pa.ListArray.from_arrays(
                        np.arange(len(indices) + 1) * len(names), values
                    ),
                    "n_surplus": widths - len(positions),
                }
            )
            record_no += len(chunk)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_rows = (
            part.as_py() for batch in batches for part in batch.to_struct_array()
        )
        return (parsed_batch for part in part_rows for parsed_batch in parse_part(part))

    schema = "path string, record_no bigint, fields array<string>, n_surplus int"
    return spread(parts).mapInArrow(parse_batches, schema)


def _parse_file_batches(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    string_list_type = pa.list_(pa.string())
    for batch in batches:
        readers = [_read_records(content) for content in batch["content"].to_pylist()]
        headers = [next(reader, []) for reader in readers]
        header_metadata = {"width": list(map(len, headers))} | {
            _POSITION_COLUMN_PREFIX
            + name: [row.index(name) + 1 if name in row else 0 for row in headers]
            for name in names
        }
        header_column = pa.array(headers, string_list_type)
        records = _enumerate_records(
            headers, readers, batch["records_before"].to_pylist()
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            file_indices, record_nos, fields = zip(*chunk)
            file_indices, record_nos = np.array(file_indices), np.array(record_nos)
            passthrough = batch.drop_columns(["content", "records_before"]).take(
                file_indices
            )
            columns = dict(zip(passthrough.column_names, passthrough.columns))
            columns |= {
                "record_no": record_nos,
                "fields": pa.array(fields, string_list_type),
            }
            columns["header"] = header_column.take(
                pa.array(file_indices, mask=record_nos != 1)
            )
            columns |= {
                name: np.int32(values)[file_indices]
                for name, values in header_metadata.items()
            }
            yield pa.record_batch(columns)


def _read_records(content: str | None, delimiter: str = ",") -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    text = (content or "").removeprefix(_BYTE_ORDER_MARK)
    text, n_replaced = re.subn(r"\r(?!\n)", _LONE_CR_PLACEHOLDER, text)
    lines = (line[0] for line in _LINE_PATTERN.finditer(text))
    records = filter(None, csv.reader(lines, delimiter=delimiter))
    if not n_replaced:
        return records
    return (
        [field.replace(_LONE_CR_PLACEHOLDER, "\r") for field in fields]
        for fields in records
    )


def _enumerate_records(
    headers, readers, record_offsets
) -> Iterator[tuple[int, int, list[str]]]:
    for file_index, (header, reader) in enumerate(zip(headers, readers)):
        if header:
            yield file_index, 0, header
        for record_no, fields in enumerate(
            reader, start=record_offsets[file_index] + 1
        ):
            yield file_index, record_no, fields


def _make_unique_column_names(header: list[str]) -> list[str]:
    """Rename empty or duplicate column names using their position, e.g. ``_c2`` and ``mass_3``."""
    names = {}
    for position, name in enumerate(header):
        name = name or f"_c{position}"
        while name.lower() in names:
            name = f"{name}_{position}"
        names[name.lower()] = name
    return list(names.values())
