"""Packed token id columns, and the word encoding cache shared by the encoders.

A document's ids are packed into one binary value of little-endian unsigned 32-bit integers. This is
the layout that training code memory-maps, and Spark can move it without processing individual ids.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from downrange.llm.batches import to_bytes_list, unflatten_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to U+0100 and up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in enumerate(_NON_PRINTABLE_BYTES, 0x100)
}

# Called once per task; returns a function that encodes a column of texts as packed ids.
EncoderFactory = Callable[[], Callable[[pa.Array], pa.Array]]

# Python memory overhead per cache entry, excluding the word's bytes and ids.
_CACHE_ENTRY_BYTES = 110


def unpack_token_ids(token_ids: Column | str) -> Column:
    """Unpack binary token ids into an ``array<bigint>`` column."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        ids = data.view(ID_TYPE).astype(np.int64)
        return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, ids)

    return F.arrow_udf(unpack, "array<bigint>")(token_ids)


def count_token_ids(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (F.length(token_ids) / ID_TYPE.itemsize).cast("bigint")


class WordEncodingCache:
    """Caches the encoding of each distinct word, and is cleared once it exceeds ``max_bytes``."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int = 160 << 20,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._known: dict[bytes, bytes] = {}
        self._n_bytes = 0

    def encode_texts(
        self, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Return packed ids for the texts formed by splitting ``vocabulary[codes]`` at ``offsets``."""
        if self._n_bytes > self._max_bytes:
            self._known, self._n_bytes = {}, 0
        words = to_bytes_list(vocabulary)
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode([words[i] for i in cache_misses]), strict=True
        ):
            packed[i] = self._known[words[i]] = ids
            self._n_bytes += len(words[i]) + len(ids) + _CACHE_ENTRY_BYTES
        data, word_offsets = flatten_bytes(
            pa.array(packed, pa.large_binary()).take(codes)
        )
        return unflatten_bytes(data, word_offsets[offsets])
