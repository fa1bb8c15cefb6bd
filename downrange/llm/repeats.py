"""Find exact duplicate substrings in a corpus and remove all but their first occurrence.

Suffixes with a common prefix of ``min_bytes`` always get the same ``home`` partition key (see
``anchors``), so the relevant part of the corpus's suffix array splits into one small array per key.
Tasks build these arrays and scan them for maximal repeats. Identical segments are indexed only
once. Texts are processed as UTF-8 bytes, and matches never cross documents. Only enough occurrences
to cover all later copies are reported; ``repeat_groups`` lists every occurrence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.llm.anchors import locate_segments
from downrange.llm.batches import flatten_bytes
from downrange.llm.homes import (
    BUCKET_BYTES,
    Occurrence,
    split_skewed_buckets,
    materialize_segments,
    scan_buckets,
    texts_as_pieces,
)
from downrange.llm.spans import (
    attach_spans,
    bytes_outside_spans,
    total_span_length,
    merge_spans,
)
from downrange.llm.suffix_array import find_maximal_repeats
from downrange.llm.tables import finish_step, split_conflicting_texts
from downrange.runtime import spread

MIN_BYTES = 100


def find_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return doc_id, start and end of the maximal spans covered by later occurrences of repeats.

    A byte is covered if it lies in a window of ``min_bytes`` that also occurs earlier: in a document
    with a smaller id, or at a smaller offset in the same document, even if the two overlap.
    """
    return _find_duplicate_spans(split_conflicting_texts(docs)[0], min_bytes)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from the texts.

    A null text is treated as empty, and long texts are not truncated. Every row with a ``doc_id``
    yields one output row, and duplicate rows do not count as repeats of each other. If an id has
    conflicting texts, one is processed and the others are unchanged. Other columns are ignored.

    Returns:
        doc_id, n_bytes, n_removed, spans, kept (the remaining bytes) and text (those bytes as a
        string, with U+FFFD for any character split by a span boundary).
    """
    (texts, conflicts), spans = split_conflicting_texts(docs), F.col("spans")
    deduplicated = attach_spans(
        texts, _find_duplicate_spans(texts, min_bytes), conflicts
    ).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        "spans",
        bytes_outside_spans(F.col("text"), spans).alias("kept"),
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _find_duplicate_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    occurrences = scan_buckets(
        _build_balanced_buckets(texts, min_bytes),
        lambda batch: _iter_covering_occurrences(batch, min_bytes),
    )
    is_first = (F.col("doc_id") == F.col("first_doc_id")) & (
        F.col("start") == F.col("first_start")
    )
    duplicates = occurrences.filter(~is_first).withColumn(
        "end", F.col("start") + F.col("length")
    )
    return finish_step(merge_spans(duplicates))


def _build_balanced_buckets(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the segments, redistributing those in skewed buckets by their full windows."""
    segments = materialize_segments(
        texts, locate_segments(texts_as_pieces(texts), min_bytes)
    )
    balanced, skewed = split_skewed_buckets(segments, BUCKET_BYTES)
    if skewed is None:
        return balanced
    skewed_pieces = skewed.select("doc_id", "start", "content").toDF(
        "doc_id", "origin", "text"
    )
    locations = locate_segments(
        spread(finish_step(skewed_pieces)), min_bytes, whole=True
    )
    return balanced.union(
        materialize_segments(texts, locations.withColumn("home", F.xxhash64("home")))
    )


def _iter_covering_occurrences(
    segments: pa.RecordBatch, min_bytes: int
) -> Iterator[Occurrence]:
    """Yield enough occurrences of the segments' repeats to cover all later occurrences."""
    data, offsets = flatten_bytes(segments["content"])
    # A duplicated segment is itself a repeat, although it is indexed only once. Map its position
    # and length to its first occurrence, which may be in another segment.
    duplicated_rows = np.flatnonzero(
        segments["has_copies"].to_numpy(zero_copy_only=False)
    )
    first_occurrences = {
        (offsets[row], offsets[row + 1] - offsets[row]): offsets[row]
        for row in duplicated_rows
    }
    length_by_start = np.zeros(len(data), np.int32)
    length_by_start[offsets[duplicated_rows]] = np.diff(offsets)[duplicated_rows]
    duplicated_lengths = {length for _, length in first_occurrences}

    for length, positions, first_pos, branch_positions in find_maximal_repeats(
        data, offsets, min_bytes
    ):
        yield from ((pos, length, first_pos) for pos in branch_positions)
        if length in duplicated_lengths:
            first_occurrences |= {
                (pos, length): first_pos
                for pos in positions[length_by_start[positions] == length]
            }
    yield from ((*span, first_pos) for span, first_pos in first_occurrences.items())
