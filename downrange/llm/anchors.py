"""Partition the repeated segments of a corpus so that identical byte windows are co-located.

A window's anchor is its minimizer: the smallest hash among the shorter n-grams it contains.
Identical windows therefore have the same anchor, and adjacent windows usually share one. A window
whose anchor occurs only once in the corpus is unique and is discarded. Every other anchor is
assigned a bucket (the ``home`` column): a block of one of the documents that contain it. Adjacent
windows in the same bucket are merged into a segment.

N-grams that are common in a sample sort last in the hash order, which stops boilerplate from
pulling all surrounding text into one bucket. Sampling affects only load balance, never results.

Text made of a few recurring phrases has only common n-grams, which skews their buckets. Those
buckets are repartitioned using each whole window as its own anchor. All segments in a bucket are
then substrings of one small block, which bounds the number of distinct segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downrange.llm.batches import (
    HASH_MULTIPLIER,
    HashSet,
    read_uint64_windows,
    flatten_bytes,
    map_slices,
    concat_ranges,
    mark_run_starts,
    scramble,
)
from downrange.llm.spans import merge_spans
from downrange.llm.tables import finish_step

_SAMPLE_SHARE = 1 / 200
_SAMPLE_HITS = 4
_MAX_COMMON_GRAMS = 1 << 20

# A bucket is one document block, two to four windows long, or 64 blocks for rare anchors (at most
# 64 occurrences). With whole-window anchors, blocks are a quarter of that size and 8 replaces 64.
_FEW, _FEW_WHOLE = 64, 8

_COMMON_GRAM_FLAG = np.uint64(1 << 63)
_SLICE_BYTES = 1 << 16


def locate_segments(chunks: DataFrame, window: int, whole: bool = False) -> DataFrame:
    """Return doc_id, home, start and end of segments covering all repeated ``window``-byte spans.

    Each repeated window falls in exactly one segment, and identical windows share a bucket.

    Args:
        chunks: doc_id and a text chunk that starts at byte offset ``origin`` of that document.
        whole: use whole windows as anchors, which shuffles one row per byte.
    """
    gram_size, rare_limit = (
        (window, _FEW_WHOLE) if whole else (max(2 * window // 5, 1), _FEW)
    )
    block_bits = min(max(window.bit_length(), 7) + (-1 if whole else 1), 24)
    common_bc = chunks.sparkSession.sparkContext.broadcast(
        _sample_common_grams(chunks, gram_size, block_bits)
    )

    def find_anchors(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        common = HashSet(common_bc.value[0])
        common_buckets = common_bc.value[1]
        for batch in slices:
            data, offsets = flatten_bytes(batch["text"])
            if len(data) < window:
                continue
            anchor, start, n_windows = _find_anchor_runs(
                data, offsets, window, gram_size, common
            )
            row = np.searchsorted(offsets, start, "right") - 1
            doc_id, origin = (
                batch[name].to_numpy()[row] for name in ("doc_id", "origin")
            )
            start = start - offsets[row] + origin
            # Common anchors already have a bucket and need no count, so salt them to avoid skew.
            is_common = anchor >= _COMMON_GRAM_FLAG
            bucket = np.zeros(len(anchor), np.int64)
            bucket[is_common] = common_buckets[
                np.searchsorted(common.hashes, anchor[is_common] << 1)
            ]
            anchor[is_common] = scramble(doc_id[is_common]) + start[is_common].view(
                np.uint64
            )
            yield [
                anchor.view(np.int64),
                doc_id,
                pa.array(bucket, mask=~is_common),
                start,
                n_windows,
            ]

    schema = "anchor bigint, doc_id bigint, home bigint, start int, n_windows int"
    runs = map_slices(chunks, find_anchors, schema, slice_bytes=_SLICE_BYTES)
    by_anchor = Window.partitionBy("anchor")
    min_block = F.min(_block_sort_key(block_bits))
    counted = runs.withColumns(
        {"n": F.count("*").over(by_anchor), "block": min_block.over(by_anchor)}
    )
    n, block = F.col("n"), F.col("block")
    bucket = F.coalesce(
        "home",
        F.when(n > rare_limit, block).when(n > 1, block.bitwiseOR(rare_limit - 1)),
    )
    bucketed = counted.withColumns(
        {"home": bucket, "end": F.col("start") + F.col("n_windows")}
    )
    segments = merge_spans(bucketed.filter(F.col("home").isNotNull()), "home")
    # Only periodic text exceeds the bucket size. Split to that size, most segments are duplicates.
    max_length = F.lit(rare_limit << block_bits)
    split = segments.withColumn(
        "start", F.explode(F.sequence("start", F.col("end") - 1, max_length))
    )
    return split.withColumn(
        "end", F.least("end", F.col("start") + max_length) + window - 1
    )


def _block_sort_key(bits: int) -> Column:
    """Return a key for the block containing ``start``, ordered by doc_id hash, then by offset."""
    return F.shiftleft(F.xxhash64("doc_id"), 31 - bits) + F.shiftright("start", bits)


def _sample_common_grams(
    chunks: DataFrame, gram_size: int, block_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most frequent n-grams in a sample, and their buckets."""

    def extract_grams(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slices:
            data, offsets = flatten_bytes(batch["text"])
            n_grams = np.maximum(np.diff(offsets) - gram_size + 1, 0)
            if n_grams.any():
                hashes = _hash_grams(data, gram_size)[
                    concat_ranges(offsets[:-1], n_grams)
                ]
                doc_ids = np.repeat(batch["doc_id"].to_numpy(), n_grams)
                yield [
                    hashes.view(np.int64),
                    doc_ids,
                    concat_ranges(batch["origin"].to_numpy(), n_grams),
                ]

    sample = chunks.sample(fraction=_SAMPLE_SHARE, seed=1)
    schema = "hash bigint, doc_id bigint, start int"
    common = (
        map_slices(sample, extract_grams, schema, slice_bytes=_SLICE_BYTES)
        .groupBy("hash")
        .agg(F.count("*").alias("n"), F.min(_block_sort_key(block_bits)).alias("home"))
        .filter(F.col("n") >= _SAMPLE_HITS)
    )
    top = (
        finish_step(common)
        .orderBy(F.desc("n"), "home")
        .limit(_MAX_COMMON_GRAMS)
        .toArrow()
    )
    hashes = top["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], top["home"].to_numpy()[order]


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram_size: int, common: HashSet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start and window count of each run of windows that share an anchor.

    A run whose anchor recurs, as in periodic text, is emitted twice so that it counts as repeated.
    """
    hashes = _hash_grams(data, gram_size)
    keys = hashes >> np.uint64(1)
    keys[common.find(hashes)[0]] |= _COMMON_GRAM_FLAG
    minimizers, width = keys, 1
    while step := min(width, window - gram_size + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_run_start = np.append(mark_run_starts(minimizers), True)
    is_run_start[np.minimum(np.append(offsets, window_ends), len(minimizers))] = True
    run_offsets = np.flatnonzero(is_run_start)
    in_text = (
        run_offsets[:-1]
        < window_ends[np.searchsorted(offsets, run_offsets[:-1], "right") - 1]
    )
    recurrences = np.flatnonzero(
        (keys[: len(minimizers)] == minimizers) & ~is_run_start[1:]
    )
    repeats = in_text.astype(np.int64)
    repeats[np.searchsorted(run_offsets, recurrences, "right") - 1] *= 2
    runs = np.repeat(np.arange(len(repeats)), repeats)
    return minimizers[run_offsets[runs]], run_offsets[runs], np.diff(run_offsets)[runs]


def _hash_grams(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash the ``gram_size`` bytes at every offset, doubling the hashed width from eight bytes."""
    width = min(gram_size, 8)
    hashes = (
        read_uint64_windows(data) & np.uint64((1 << 8 * width) - 1)
    ) * HASH_MULTIPLIER
    while step := min(width, gram_size - width):
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined += hashes[step:]
        hashes = np.multiply(combined, HASH_MULTIPLIER, out=combined)
        width = width + step
    return hashes[: len(data) - gram_size + 1]
