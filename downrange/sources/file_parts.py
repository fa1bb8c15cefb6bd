"""Read text files of any size as record-aligned *parts*, with multiple tasks per file.

A task that starts in the middle of a file cannot know whether it is inside a quoted value, so it
cannot locate record boundaries. A large file is therefore read in three steps:

1. Spark's text source assigns byte ranges to tasks. Each task stores its range as *blocks*, each
   with a summary of its record boundaries for every possible starting state.
2. A prefix scan over the summaries resolves each block's starting state and first record number.
3. The bytes between a block's first and last record boundary form one part. The remaining fragments
   are merged with those of adjacent blocks into single-record *boundary parts*. Only these
   fragments need to be grouped.

Each small file is a single part. All sizes derive from ``spark.sql.files.maxPartitionBytes`` and do
not affect results. Any storage and compression codec that Spark can read is supported.
"""

import json
import re
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.operators.sequences import scan_in_order
from downrange.runtime import (
    checkpoint_as_table,
    configure_arrow_batch_size,
    get_max_partition_bytes,
)
from downrange.sources import filesystem

# Size limit for a reassembled record. Without it, an unclosed quote could pull in the entire file.
MAX_RECORD_BYTES = 128 << 20

# Number of leading bytes a grammar uses to detect a file's layout.
HEAD_BYTES = 64 << 10

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_BLOCKS_PER_TASK, _SMALL_FILES_PER_TASK = 8, 32

# Splitting a block takes many times its size in memory, so cap it regardless of partition size.
_MAX_BLOCK_BYTES = 2 << 20

# File extensions that Spark recognizes as compressed.
_COMPRESSED_PATH_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

# Of those formats, only bzip2 can be split across tasks.
_SPLITTABLE_PATH_PATTERN = r"(?i)\.bz2$"

_BLOCK_SCHEMA = "path string, start bigint, n_bytes bigint, head binary, summary string, data binary"
_BLOCK_POSITION_SCHEMA = (
    "block_id bigint, layout string, n_before bigint, n_ends bigint, first_end int, last_end int,"
    " end int, is_last boolean, overflows boolean"
)


class BlockTransition(NamedTuple):
    """The parser state after a block, with the count and exclusive offsets of its record ends."""

    state: Any
    n_ends: int = 0
    first_end: int = 0
    last_end: int = 0


class RecordGrammar(Protocol):
    """Interface for detecting record boundaries in a file format."""

    # Blocks end immediately after this character, which should occur in nearly every record.
    separator: str

    # An alternate separator that tolerant scans use to detect corrupt files. A well-formed file
    # must not end with either character.
    witness: str

    def begin(self, head: bytes) -> tuple[str, Any]:
        """Return the file's layout name and initial parser state."""

    def summarize(self, block: bytes) -> Any:
        """Return a compact, JSON-serializable summary of a block for use by ``cross``."""

    def cross(self, summary: Any, state: Any) -> BlockTransition:
        """Return the transition for a block that starts in ``state``."""


def summarize_record_ends(ends: np.ndarray) -> list[int]:
    """Return the count, first and last of the ascending offsets, or zeros if there are none."""
    return [len(ends), int(ends[0]), int(ends[-1])] if len(ends) else [0, 0, 0]


def scan_parts(
    spark: SparkSession, path: str, grammar: RecordGrammar, tolerant: bool = False
) -> DataFrame:
    """Read a file, a directory (recursively) or a glob pattern as record-aligned parts.

    Args:
        tolerant: if true, an unreadable file yields one part with only its path set instead of
            raising. This requires decompressing large compressed files twice. A corrupt large bzip2
            file still raises, because the corruption could otherwise go undetected.

    Returns:
        A DataFrame with path; records_before, the record offset within the file; data; opens_file
        and closes_file, which flag a file's first and last part; layout, null for an unsplit file;
        and is_cut, which flags a record truncated for exceeding the size limit.
    """
    if filesystem.exists(spark, path):
        if path.rpartition("/")[2].startswith(
            ("_", ".")
        ) and not filesystem.is_directory(spark, path):
            raise ValueError(f"Spark takes {path} for a hidden file, and would skip it")
        path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
    configure_arrow_batch_size(spark)
    size = F.col("_metadata.file_size")
    is_small = size <= get_max_partition_bytes(spark) // _SMALL_FILES_PER_TASK
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files = listing.select(
        _path_column(), size.alias("size"), is_small.alias("is_small")
    )

    small_files = spark.read.option("ignoreCorruptFiles", tolerant)
    small_files = small_files.text(
        path, wholetext=True, recursiveFileLookup=True
    ).filter(is_small)
    parts = _select_part_columns(
        small_files.select(_path_column(), _data_column()),
        opens_file=True,
        closes_file=True,
    )
    if tolerant:
        parts = checkpoint_as_table(parts)
    if not (large_files := files.filter(~F.col("is_small"))).isEmpty():
        blocks = _materialize_blocks(spark, path, ~is_small, grammar, tolerant)
        if tolerant:
            large_files = large_files.join(
                _measure_decompressed_bytes(spark, path, ~is_small, grammar),
                "path",
                "left",
            )
        parts = parts.union(
            _split_blocks_into_parts(
                blocks, _compute_block_positions(blocks, large_files, grammar, tolerant)
            )
        )
    if not tolerant:
        return parts
    unreadable_files = files.select("path").join(
        parts.filter("closes_file"), "path", "left_anti"
    )
    return parts.unionByName(unreadable_files, allowMissingColumns=True)


def _materialize_blocks(
    spark: SparkSession,
    path: str,
    is_large: Column,
    grammar: RecordGrammar,
    tolerant: bool,
) -> DataFrame:
    """Read large files once and checkpoint the blocks, as input splits vary with cluster size."""
    block_bytes = min(
        max(get_max_partition_bytes(spark) // _BLOCKS_PER_TASK, 1), _MAX_BLOCK_BYTES
    )
    is_bzip2 = F.col("_metadata.file_name").rlike(_SPLITTABLE_PATH_PATTERN)

    def read_pieces(file_filter: Column, ignore_corrupt: bool) -> DataFrame:
        reader = spark.read.option("ignoreCorruptFiles", ignore_corrupt)
        text_df = reader.text(path, lineSep=grammar.separator, recursiveFileLookup=True)
        return text_df.filter(is_large & file_filter).select(
            _path_column(), "_metadata.file_block_start", _data_column()
        )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = (
            chunk
            for batch in batches
            for chunk in _merge_adjacent_pieces(batch, grammar.separator, block_bytes)
        )
        for (file_path, start), chunks in groupby(merged, itemgetter(0)):
            min_offset = start
            for block in _buffer_into_blocks(map(itemgetter(1), chunks), block_bytes):
                head = block[:HEAD_BYTES] if min_offset < 2 * HEAD_BYTES else b""
                row = {
                    "path": file_path,
                    "start": start,
                    "n_bytes": len(block),
                    "head": head,
                }
                row |= {"summary": json.dumps(grammar.summarize(block)), "data": block}
                yield pa.RecordBatch.from_pylist([row])
                min_offset += len(block)

    pieces = read_pieces(~is_bzip2, tolerant).union(read_pieces(is_bzip2, False))
    blocks = pieces.mapInArrow(build_blocks, _BLOCK_SCHEMA)
    return checkpoint_as_table(
        blocks.withColumn("block_id", F.monotonically_increasing_id())
    )


def _measure_decompressed_bytes(
    spark: SparkSession, path: str, is_large: Column, grammar: RecordGrammar
) -> DataFrame:
    """Measure decompressed file sizes with a second read, splitting on ``grammar.witness``.

    Spark does not report when it abandons a corrupt file, but it always stops right after a
    separator. Reads with two different separators therefore stop at different offsets in a corrupt
    file, whereas both reach the end of a valid one.
    """
    reader = spark.read.option("ignoreCorruptFiles", True)
    file_path = F.col("_metadata.file_path")
    pieces = reader.text(path, lineSep=grammar.witness, recursiveFileLookup=True)
    unsplittable = pieces.filter(
        is_large
        & file_path.rlike(_COMPRESSED_PATH_PATTERN)
        & ~file_path.rlike(_SPLITTABLE_PATH_PATTERN)
    )
    return unsplittable.groupBy(_path_column()).agg(
        F.sum(F.octet_length("value") + 1).alias("n_witnessed")
    )


def _merge_adjacent_pieces(
    pieces: pa.RecordBatch, separator: str, target_bytes: int
) -> Iterator[tuple]:
    """Concatenate adjacent pieces of the same input split, restoring the separator after each."""
    paths, starts, data = pieces.columns
    chunk_ids = (
        np.cumsum(pc.binary_length(data).to_numpy() + 1, dtype=np.int64) // target_bytes
    )
    is_new_file = np.asarray(pc.not_equal(paths[1:], paths[:-1]))
    boundaries = (
        np.flatnonzero(is_new_file | (np.diff(starts) != 0) | (np.diff(chunk_ids) != 0))
        + 1
    )
    for first, end in pairwise([0, *boundaries, len(data)]):
        piece_list = pa.ListArray.from_arrays([first, end], data)
        joined = pc.binary_join(piece_list, pa.scalar(separator, data.type))[0].as_py()
        yield (paths[first].as_py(), starts[first].as_py()), joined + separator.encode()


def _buffer_into_blocks(chunks: Iterator[bytes], target_bytes: int) -> Iterator[bytes]:
    block = bytearray()
    for chunk in chunks:
        block += chunk
        if len(block) >= target_bytes:
            yield bytes(block)
            block.clear()
    if block:
        yield bytes(block)


def _compute_block_positions(
    blocks: DataFrame, files: DataFrame, grammar: RecordGrammar, tolerant: bool
) -> DataFrame:
    """Resolve record boundaries by scanning each file's metadata row, then its blocks in order."""

    def scan_file(rows: Iterator[dict]) -> Iterator[tuple]:
        file_info = next(rows)
        # The text source strips a byte order mark and does not report a trailing separator.
        size_diff = file_info["n_bytes"] - file_info["size"]
        bom_length = len(BYTE_ORDER_MARK)
        is_complete = size_diff in (0, 1, -bom_length, 1 - bom_length)
        if re.search(_COMPRESSED_PATH_PATTERN, file_info["path"]):
            size_diff = int(grammar.separator != "\n")
            is_strict_read = not tolerant or re.search(
                _SPLITTABLE_PATH_PATTERN, file_info["path"]
            )
            is_complete = (
                is_strict_read or file_info["n_witnessed"] == file_info["n_bytes"]
            )
        if not is_complete:
            if tolerant:
                return
            raise OSError(f"{file_info['path']} changed while it was read")
        added_bytes = size_diff % bom_length
        layout, state = grammar.begin(
            file_info["head"][: min(file_info["n_bytes"] - added_bytes, HEAD_BYTES)]
        )
        n_before = pending_bytes = 0
        for block_no, block in enumerate(rows, start=1):
            state, n_ends, first_end, last_end = grammar.cross(
                json.loads(block["summary"]), state
            )
            is_last = block_no == file_info["n_blocks"]
            end = block["n_bytes"] - added_bytes * is_last
            offsets = [
                min(offset, end) if n_ends else end
                for offset in (first_end, last_end, end)
            ]
            overflows = pending_bytes + offsets[0] > MAX_RECORD_BYTES
            yield block[
                "block_id"
            ], layout, n_before, n_ends, *offsets, is_last, overflows
            n_before = n_before + n_ends
            pending_bytes = end - last_end if n_ends else pending_bytes + end

    totals = blocks.groupBy("path").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.count("*").alias("n_blocks"),
        _concat_block_bytes("head", F.length("head") > 0).alias("head"),
    )
    file_metadata = totals.join(files, "path")
    rows = file_metadata.unionByName(
        blocks.drop("head", "data"), allowMissingColumns=True
    )
    return checkpoint_as_table(
        scan_in_order(
            rows, "path", ["start", "block_id"], scan_file, _BLOCK_POSITION_SCHEMA
        )
    )


def _split_blocks_into_parts(blocks: DataFrame, positions: DataFrame) -> DataFrame:
    """Split blocks into parts. Blocks are not shuffled if ``positions`` can be broadcast."""
    positioned = blocks.join(positions, "block_id")
    first_end = F.col("first_end")
    last_end = F.col("last_end")
    n_before = F.col("n_before")

    def slice_data(start: Column, end: Column) -> Column:
        return F.substring("data", start + 1, end - start)

    def make_fragment(*values: Column) -> Column:
        names = "records_before", "data", "closes_file", "is_cut"
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    false_lit = F.lit(False)
    overflows = F.col("overflows")
    head = make_fragment(
        n_before,
        F.when(~overflows, slice_data(F.lit(0), first_end)),
        false_lit,
        overflows,
    )
    tail = make_fragment(
        n_before + F.col("n_ends"),
        slice_data(last_end, F.col("end")),
        positioned.is_last,
        false_lit,
    )
    fragments = positioned.select(
        "path", "layout", "start", "block_id", F.inline(F.array(head, tail))
    )
    boundary_parts = fragments.groupBy("path", "layout", "records_before").agg(
        _concat_block_bytes("data", ~F.col("is_cut")).alias("data"),
        *(F.bool_or(name).alias(name) for name in ("closes_file", "is_cut")),
    )
    inner = positioned.filter(F.col("n_ends") > 1)
    return _select_part_columns(
        inner, records_before=n_before + 1, data=slice_data(first_end, last_end)
    ).union(
        _select_part_columns(
            checkpoint_as_table(boundary_parts), opens_file=F.col("records_before") == 0
        )
    )


def _concat_block_bytes(column_name: str, condition: Column) -> Column:
    """Concatenate a binary column across the blocks matching ``condition``, in file order."""
    sorted_blocks = F.sort_array(
        F.collect_list(F.when(condition, F.struct("start", "block_id", column_name)))
    )
    return F.aggregate(
        sorted_blocks, F.lit(b""), lambda acc, block: F.concat(acc, block[column_name])
    )


def _select_part_columns(df: DataFrame, **overrides: Column | bool) -> DataFrame:
    """Select the part columns from ``overrides``, then ``df``, then the inner-part defaults."""
    defaults = {"path": None, "records_before": F.lit(0).cast("bigint"), "data": None}
    defaults |= {"opens_file": False, "closes_file": False, "is_cut": False}
    defaults["layout"] = F.lit(None).cast("string")
    values = (
        defaults
        | {name: F.col(name) for name in df.columns if name in defaults}
        | overrides
    )
    return df.select([F.lit(value).alias(name) for name, value in values.items()])


def _path_column() -> Column:
    return F.col("_metadata.file_path").alias("path")


def _data_column() -> Column:
    return F.col("value").cast("binary").alias("data")
