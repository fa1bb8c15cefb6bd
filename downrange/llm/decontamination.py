"""Detect and remove benchmark contamination in training documents.

Documents and benchmark items are tokenized into words: runs of digits, letters and non-ASCII
characters, with A-Z lower-cased. The items' word windows (n-grams) are broadcast as a hash set.
Every document window is looked up in it, and each hit is verified word by word to rule out hash
collisions. Documents are not shuffled.

A benchmark too large for one broadcast is split into chunks, with one scan per chunk. Only the hits
are materialized between scans, and only documents with hits may need a shuffle to join them.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from downrange.llm.batches import (
    ALPHANUMERIC_OR_NON_ASCII,
    HASH_MULTIPLIER,
    HashSet,
    TokenizedTexts,
    map_slices_to_struct,
    filter_slices,
    flatten_bytes,
    offsets_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    scramble,
    split_words,
)
from downrange.llm.spans import SPANS_TYPE, bytes_outside_spans
from downrange.llm.tables import (
    finish_step,
    drop_null_doc_ids,
    join_sparse,
    text_key,
    text_or_empty,
    select_texts,
)

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast. The window index is about twelve times as large.
BROADCAST_TEXT_BYTES = 8 << 20

_MATCHES_SCHEMA = (
    f"n_words bigint, hit_words array<int>, item_ids array<bigint>, spans {SPANS_TYPE}"
)
_HIT_COLUMN_TYPES = {"hit_words": "array<int>", "item_ids": "array<bigint>"}
_TEXT_KEY_COLUMNS = ("doc_id", "text_key")


class _WindowIndex(NamedTuple):
    """The distinct word windows of a benchmark chunk, sorted by hash."""

    vocabulary: pa.Array
    # One row per window: 1-based vocabulary indices, right-padded with 0 for short windows.
    words: np.ndarray
    hashes: np.ndarray
    lengths: list[int]
    item_bounds: np.ndarray
    item_ids: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    A window is ``window_words`` consecutive words of an item. A shorter item forms a single window,
    and an item with no words or null text has none. An item with a null ``item_id`` still matches
    but is omitted from ``item_ids``. A benchmark larger than ``broadcast_bytes`` is split into
    chunks of that size, with one scan per chunk.

    Null or empty texts have no words, and long texts are not truncated. Each input row with a
    non-null ``doc_id`` produces one output row, including duplicates. Duplicate items count once,
    and an empty benchmark matches nothing. Other columns are ignored.

    Returns:
        doc_id, text, n_words, hit_words (0-based word indices), item_ids (distinct, ascending)
        and spans (runs of consecutive matched words, as UTF-8 byte offsets).
    """
    texts = select_texts(docs)
    hits, last_index = _scan_all_but_last_chunk(
        texts, benchmark, window_words, broadcast_bytes
    )
    if hits is not None:
        agg_exprs = (
            F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
            for name in _HIT_COLUMN_TYPES
        )
        prior_hits = finish_step(hits.groupBy(*_TEXT_KEY_COLUMNS).agg(*agg_exprs))
        texts = join_sparse(
            texts.select("*", text_key()), prior_hits, "left", _TEXT_KEY_COLUMNS
        )
    return _scan(texts, last_index)


def remove_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``doc_id`` and ``text`` with matched spans removed, including their inner separators."""
    clean_text = bytes_outside_spans(F.col("text"), F.col("spans")).cast("string")
    return find_contamination(docs, benchmark, **options).select(
        "doc_id", clean_text.alias("text")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop each row whose own text has a match, as defined by ``find_contamination``."""
    remaining = drop_null_doc_ids(docs)
    texts = select_texts(docs)
    hits, last_index = _scan_all_but_last_chunk(
        texts, benchmark, window_words, broadcast_bytes
    )
    if hits is not None:
        keyed = remaining.select("doc_id", text_key(), F.struct("*").alias("row"))
        contaminated_keys = finish_step(hits.select(*_TEXT_KEY_COLUMNS).distinct())
        remaining = join_sparse(
            keyed, contaminated_keys, "left_anti", _TEXT_KEY_COLUMNS
        ).select("row.*")
    return _filter_uncontaminated(remaining, last_index)


def _scan_all_but_last_chunk(
    texts: DataFrame, benchmark: DataFrame, width: int, max_bytes: int
) -> tuple[DataFrame | None, _WindowIndex]:
    """Return the materialized hits of all chunks but the last, and the last chunk's window index.

    The hits are None if there is only one chunk. Otherwise they have one row per matched text and
    chunk, even if the input row is duplicated.
    """
    chunks = _iter_benchmark_chunks(benchmark, max_bytes)
    chunk_hits = []
    window_index = _build_window_index(next(chunks), width)
    for items in chunks:
        matched = _scan(texts, window_index).filter(F.size("hit_words") > 0)
        chunk_hits.append(
            finish_step(
                matched.select("doc_id", text_key(), *_HIT_COLUMN_TYPES).distinct()
            )
        )
        window_index = _build_window_index(items, width)
    return reduce(DataFrame.union, chunk_hits) if chunk_hits else None, window_index


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield one or more chunks of items. Only a single-item chunk can exceed ``max_bytes``."""
    chunk, n_bytes = [], 0
    sized_items = benchmark.select(
        "item_id", "text", F.octet_length("text").alias("n_bytes")
    )
    for item in sized_items.filter(F.col("n_bytes") > 0).toLocalIterator():
        if chunk and n_bytes + item.n_bytes > max_bytes:
            yield chunk
            chunk, n_bytes = [], 0
        chunk.append(item)
        n_bytes += item.n_bytes
    yield chunk


def _build_window_index(items: list[Row], width: int) -> _WindowIndex:
    words = split_words(
        pa.array([item.text for item in items], pa.string()), ALPHANUMERIC_OR_NON_ASCII
    )
    n_words = np.diff(words.bounds)
    n_windows = np.where(n_words > width, n_words - width + 1, n_words > 0)
    item_indices = np.repeat(np.arange(len(items)), n_windows)
    starts = concat_ranges(words.bounds[:-1], n_windows)
    lengths = np.minimum(n_words, width)[item_indices]

    window_codes = np.zeros((len(starts), width), np.int32)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        has_word = lengths > position
        window_codes[has_word, position] = words.codes[starts[has_word] + position] + 1
        hashes[has_word] = hashes[has_word] * HASH_MULTIPLIER + scramble(
            window_codes[has_word, position]
        )

    order = np.lexsort([*window_codes.T, hashes])
    window_codes = window_codes[order]
    item_indices = item_indices[order]
    is_first = np.diff(window_codes, axis=0, prepend=-1).any(axis=1)
    item_ids = pa.array([row.item_id for row in items], pa.int64()).take(item_indices)
    window_ids = (np.cumsum(is_first) - 1)[
        item_ids.is_valid().to_numpy(zero_copy_only=False)
    ]
    return _WindowIndex(
        words.vocabulary,
        window_codes[is_first],
        hashes[order][is_first],
        np.unique(lengths).tolist(),
        np.searchsorted(window_ids, np.arange(is_first.sum() + 1)),
        item_ids.drop_null().to_numpy(),
    )


def _scan(docs: DataFrame, window_index: _WindowIndex) -> DataFrame:
    """Match ``docs`` against ``window_index``, merging in any hits from earlier benchmark chunks."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(window_index))

    def find_matches(slices: Iterator[tuple[pa.Array, ...]]) -> Iterator[list]:
        index = _WindowIndex(*broadcast_index.value)
        hash_set = HashSet(index.hashes)
        for texts, *prior_hits in slices:
            words = split_words(texts, ALPHANUMERIC_OR_NON_ASCII)
            word_to_row = offsets_to_parent_indices(words.bounds)
            is_hit = np.zeros(len(word_to_row), bool)
            row_item_pairs = [np.zeros((2, 0), np.int64)]
            if prior_hits:
                (hit_rows, hit_words), hit_items = map(_flatten_lists, prior_hits)
                is_hit[words.bounds[hit_rows] + hit_words] = True
                row_item_pairs.append(np.stack(hit_items))
            for length, starts, window_ids in _iter_verified_hits(
                words, word_to_row, index, hash_set
            ):
                is_hit[starts[:, None] + np.arange(length)] = True
                rows, window_ids = np.unique([word_to_row[starts], window_ids], axis=1)
                item_starts = index.item_bounds[window_ids]
                item_ends = index.item_bounds[window_ids + 1]
                item_ids = index.item_ids[
                    concat_ranges(item_starts, item_ends - item_starts)
                ]
                row_item_pairs.append(
                    np.stack([np.repeat(rows, item_ends - item_starts), item_ids])
                )
            hits = np.flatnonzero(is_hit)
            yield [
                np.diff(words.bounds),
                _build_list_array(
                    len(texts),
                    word_to_row[hits],
                    hits - words.bounds[word_to_row[hits]],
                ),
                _build_list_array(
                    len(texts), *np.unique(np.hstack(row_item_pairs), axis=1)
                ),
                _build_hit_spans(texts, words, hits, word_to_row[hits]),
            ]

    matches = map_slices_to_struct(
        docs,
        find_matches,
        _MATCHES_SCHEMA,
        "text",
        *(n for n in _HIT_COLUMN_TYPES if n in docs.columns),
    )
    return docs.withColumn("found", matches).select("doc_id", "text", "found.*")


def _filter_uncontaminated(docs: DataFrame, window_index: _WindowIndex) -> DataFrame:
    """Keep the documents that contain no window from ``window_index``."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(window_index))

    def compute_clean_masks(slices: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        index = _WindowIndex(*broadcast_index.value)
        hash_set = HashSet(index.hashes)
        for texts in slices:
            words = split_words(texts, ALPHANUMERIC_OR_NON_ASCII)
            word_to_row = offsets_to_parent_indices(words.bounds)
            is_clean = np.ones(len(texts), bool)
            for _, starts, _ in _iter_verified_hits(
                words, word_to_row, index, hash_set
            ):
                is_clean[word_to_row[starts]] = False
            yield is_clean

    return filter_slices(docs, text_or_empty(), compute_clean_masks)


def _iter_verified_hits(
    words: TokenizedTexts,
    word_to_row: np.ndarray,
    index: _WindowIndex,
    hash_set: HashSet,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each window length with the start positions and window ids of its verified matches."""
    vocab_codes = (
        pc.index_in(words.vocabulary, index.vocabulary).fill_null(-1).to_numpy() + 1
    )
    codes = vocab_codes[words.codes]
    word_hashes = scramble(vocab_codes)[words.codes]
    hashes = word_hashes
    for length in range(1, max(index.lengths, default=0) + 1):
        if length in index.lengths:
            starts, window_ids = hash_set.find(hashes)
            expected = index.words[window_ids]
            is_match = (
                codes[starts[:, None] + np.arange(length)] == expected[:, :length]
            ).all(axis=1)
            is_match &= np.count_nonzero(expected, axis=1) == length
            is_match &= word_to_row[starts] == word_to_row[starts + length - 1]
            yield length, starts[is_match], window_ids[is_match]
        hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[length:]


def _build_hit_spans(
    texts: pa.Array, words: TokenizedTexts, hits: np.ndarray, rows: np.ndarray
) -> pa.Array:
    is_span_start = mark_run_starts(hits - np.arange(len(hits))) | mark_run_starts(rows)
    first_words = hits[is_span_start]
    last_words = hits[np.roll(is_span_start, -1)]
    rows = rows[is_span_start]
    text_starts = flatten_bytes(texts)[1][rows]
    starts = words.starts[first_words]
    ends = words.starts[last_words] + words.lengths[last_words]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return _build_list_array(len(texts), rows, spans)


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def _build_list_array(
    n_rows: int, rows: np.ndarray, values: np.ndarray | pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)), values
    )
