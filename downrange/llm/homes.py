"""Materialize located segments (see ``anchors``) and scan them by bucket (the ``home`` column)."""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.llm.batches import flatten_bytes, map_slices
from downrange.llm.spans import bytes_in_span, bind_once
from downrange.llm.tables import finish_step, join_sparse
from downrange.operators.joins import skew_aware_join
from downrange.runtime import spread

# A bucket whose distinct segments exceed this many bytes is skewed: too large for a single task.
BUCKET_BYTES = 2 << 20

# Small buckets are indexed together, in batches of about this many bytes.
_INDEX_BYTES = 1 << 16

# Maximum number of rows per output batch.
_OUTPUT_ROWS = 1 << 16

# (offset, length, offset of the first occurrence) within a batch's concatenated segment bytes.
Occurrence = tuple[int, int, int]


def texts_as_pieces(texts: DataFrame) -> DataFrame:
    """Convert whole documents to the piece format that ``locate_segments`` expects."""
    return spread(texts).withColumn("origin", F.lit(0))


def materialize_segments(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Materialize the segments at ``locations`` with their ``content`` and a ``digest`` dedup key.

    Any extra columns are integer metadata about the content and are included in the digest.
    """
    segment_columns = locations.drop("doc_id").columns
    locations_by_doc = locations.groupBy("doc_id").agg(
        F.collect_list(F.struct(segment_columns)).alias("stretches")
    )
    with_content = bind_once(
        F.col("text").cast("binary"),
        lambda data: F.transform(
            "stretches", lambda s: s.withField("content", bytes_in_span(data, s))
        ),
    )
    segments = join_sparse(texts, finish_step(locations_by_doc)).select(
        "doc_id", F.inline(with_content)
    )
    metadata = (
        F.concat(name, F.lit(":")).cast("binary")
        for name in _metadata_columns(segments)
    )
    digest = F.unhex(F.sha2(F.concat(*metadata, "content"), 256))
    end = F.col("start") + F.length("content")
    return finish_step(segments.withColumns({"end": end, "digest": digest}))


def split_skewed_buckets(
    segments: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the segments of non-skewed buckets and those of skewed buckets (None if there are none).

    A bucket is skewed if its distinct segments total more than ``max_bytes``.
    """
    segment_sizes = segments.select(
        "home", F.xxhash64("digest"), F.expr("end - start AS size")
    ).distinct()
    bucket_sizes = segment_sizes.groupBy("home").agg(F.sum("size").alias("size"))
    skewed_buckets = finish_step(
        bucket_sizes.filter(F.col("size") > max_bytes).select("home")
    )
    if skewed_buckets.isEmpty():
        return segments, None
    subsets = (
        skew_aware_join(segments, skewed_buckets, "home", how)
        for how in ("left_anti", "left_semi")
    )
    return tuple(subset.select(segments.columns) for subset in subsets)


def scan_buckets(
    segments: DataFrame, scan: Callable[[pa.RecordBatch], Iterator[Occurrence]]
) -> DataFrame:
    """Run ``scan`` on complete buckets and propagate each segment's matches to all its duplicates.

    ``scan`` receives each distinct segment once, in corpus order, with a ``has_copies`` flag.

    Returns:
        first_doc_id, first_start and length of a repeat, and doc_id and start of an occurrence.
    """
    position = F.struct("doc_id", "start")
    distinct_segments = segments.groupBy("digest").agg(
        *(
            F.first(name).alias(name)
            for name in ("home", "content", *_metadata_columns(segments))
        ),
        F.min(position).alias("place"),
        (F.min(position) != F.max(position)).alias("has_copies"),
    )

    def scan_batch(batch: pa.RecordBatch) -> Iterator[list]:
        occurrences = scan(batch)
        while chunk := list(islice(occurrences, _OUTPUT_ROWS)):
            yield _resolve_occurrences(batch, chunk)

    schema = (
        "digest binary, offset int, length int, first_doc_id bigint, first_start int"
    )
    matches = finish_step(
        map_buckets(distinct_segments.repartition("home"), scan_batch, schema)
    )
    all_matches = skew_aware_join(
        segments.select("digest", "doc_id", "start"), matches, "digest"
    )
    start = (F.col("start") + F.col("offset")).alias("start")
    return all_matches.select("first_doc_id", "first_start", "length", "doc_id", start)


def map_buckets(
    segments: DataFrame, func: Callable[[pa.RecordBatch], Iterator[list]], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete buckets, with each bucket sorted by ``place``.

    ``func`` yields columns matching ``schema``. The segments must be partitioned by ``home``.
    """

    def process_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            columns for batch in _rebatch_by_bucket(slices) for columns in func(batch)
        )

    sorted_segments = segments.sortWithinPartitions("home", "place")
    return map_slices(
        sorted_segments, process_partition, schema, "content", _INDEX_BYTES
    )


def _metadata_columns(segments: DataFrame) -> list[str]:
    return segments.drop("doc_id", "home", "start", "end", "content", "digest").columns


def _resolve_occurrences(
    segments: pa.RecordBatch, occurrences: list[Occurrence]
) -> list:
    """Map occurrences to segment digest and offset, and first occurrences to doc_id and start."""
    _, bounds = flatten_bytes(segments["content"])
    doc_ids, starts = (field.to_numpy() for field in segments["place"].flatten())
    offsets, lengths, first_offsets = np.array(occurrences, np.int64).T
    rows, first_rows = (
        np.searchsorted(bounds, positions, "right") - 1
        for positions in (offsets, first_offsets)
    )
    first_starts = starts[first_rows] + first_offsets - bounds[first_rows]
    digests = segments["digest"].take(rows)
    return [digests, offsets - bounds[rows], lengths, doc_ids[first_rows], first_starts]


def _rebatch_by_bucket(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``home`` so that no bucket is split across batches."""
    pending = []
    for batch in slices:
        bucket_ids = batch["home"].to_numpy()
        last_bucket_start = int(np.searchsorted(bucket_ids, bucket_ids[-1]))
        if last_bucket_start or (
            pending and pending[-1]["home"][-1].as_py() != bucket_ids[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)
