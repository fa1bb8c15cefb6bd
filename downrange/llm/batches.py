"""Helpers for processing text inside tasks as flat byte arrays, in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downrange.runtime import BATCH_BYTES, configure_arrow_batch_size

# 2^64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words up to this length use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_BYTES = [bytes([value]) for value in range(256)]
NOT_SPACE = np.array([not byte.isspace() for byte in _BYTES])
ALPHANUMERIC_OR_NON_ASCII = np.array(
    [byte.isalnum() or not byte.isascii() for byte in _BYTES]
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, in order. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    # Byte offset of each word, relative to the start of the first text.
    starts: np.ndarray
    lengths: np.ndarray


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
    by: str = "text",
    slice_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` per partition to row slices with about ``slice_bytes`` of column ``by``.

    ``func`` yields lists of columns, which are converted to ``schema``.
    """
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[part]
            for batch in batches
            for part in iter_slices(batch[by], slice_bytes)
        )
        for columns in func(slices):
            yield pa.record_batch(list(columns), schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def map_slices_to_struct(
    df: DataFrame,
    func: Callable[[Iterator[tuple[pa.Array, ...]]], Iterator[Sequence]],
    schema: str,
    text: Column | str,
    *other_cols: Column | str,
) -> Column:
    """Return a ``schema`` struct whose fields ``func`` yields per slice of (text, *other_cols).

    Unlike with ``map_slices``, rows keep their text without it being serialized back from Python.
    """
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def struct_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            batch[part].flatten()
            for batch in batches
            for part in iter_slices(batch.field(0))
        )
        for columns in func(map(tuple, slices)):
            yield pa.record_batch(list(columns), schema=arrow_schema).to_struct_array()
            pa.default_memory_pool().release_unused()

    return struct_udf.asNondeterministic()(F.struct(text, *other_cols))


def filter_slices(
    df: DataFrame,
    text: Column,
    predicate: Callable[[Iterator[pa.Array]], Iterator[np.ndarray]],
) -> DataFrame:
    """Filter rows with ``predicate``, which yields a boolean mask for each slice of ``text``.

    The filter needs no shuffle, and the other columns are never sent to Python.
    """
    configure_arrow_batch_size(df.sparkSession)

    @F.arrow_udf("boolean")
    def filter_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (texts[part] for texts in batches for part in iter_slices(texts))
        for mask in predicate(slices):
            yield pa.array(mask)
            pa.default_memory_pool().release_unused()

    # Mark the expensive UDF nondeterministic so the optimizer neither evaluates it twice nor
    # pushes it below a ``spread``.
    return df.where(filter_udf.asNondeterministic()(text))


def iter_slices(values: pa.Array, n_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a column into slices of about ``n_bytes`` each, without splitting any value."""
    starts = np.flatnonzero(
        mark_run_starts(flatten_bytes(values)[1][:-1] // n_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Null is treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a binary column to a list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each flattened element, the index of the list that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mix in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed *= HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
    return mixed


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray, fold_case: bool = True
) -> TokenizedTexts:
    """Tokenize texts using the ``is_word_byte`` lookup table, lowercasing A-Z by default."""
    data, word_mask, offsets, starts, lengths = _find_words(
        texts, is_word_byte, fold_case
    )
    encoded = unflatten_bytes(
        data[word_mask], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, lengths
    )


def hash_words(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word ``split_words`` would find, and per-text word offsets."""
    data, _, offsets, starts, lengths = _find_words(texts, is_word_byte, fold_case=True)
    windows = read_uint64_windows(data)
    hashes = scramble(windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for consumed in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - consumed
        chunk = windows[starts[pending] + consumed] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = scramble(hashes[pending] * HASH_MULTIPLIER ^ chunk)
        pending = pending[remaining > 8]
    for word_idx in pending.tolist():
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] :][: lengths[word_idx]]
        )
    return hashes, offsets


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _find_words(
    texts: pa.Array, is_word_byte: np.ndarray, fold_case: bool
) -> tuple[np.ndarray, ...]:
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes().lower() if fold_case else data.tobytes()
    word_mask = np.frombuffer(raw.translate(is_word_byte.tobytes()), bool)
    continues_word = np.zeros(len(raw) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return (
        np.frombuffer(raw, np.uint8),
        word_mask,
        np.searchsorted(starts, offsets),
        starts,
        lengths,
    )


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their high bits that rejects most misses early."""

    def __init__(self, hashes: np.ndarray):
        bits = min(len(hashes).bit_length() + 6, 24)
        self.hashes = hashes
        self._shift = np.uint64(64 - bits)
        self._taken = np.zeros(1 << bits, bool)
        self._taken[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``queries`` and into the set for every pair of equal hashes."""
        candidates = np.flatnonzero(
            self._taken.take((queries >> self._shift).view(np.int64))
        )
        first_match = np.searchsorted(self.hashes, queries[candidates])
        counts = (
            np.searchsorted(self.hashes, queries[candidates], "right") - first_match
        )
        return np.repeat(candidates, counts), concat_ranges(first_match, counts)
