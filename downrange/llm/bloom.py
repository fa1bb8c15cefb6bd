"""A size-bounded blocked Bloom filter, built by aggregation and small enough to broadcast.

Each 64-bit hash sets a few bits of one word (Putze, Sanders and Singler, *Cache-, Hash- and
Space-Efficient Bloom Filters*, 2007). Exceeding the filter's capacity only raises the false
positive rate, so use it as a prefilter and never to determine a final result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 16 << 20

_HASHES_PER_WORD = 4

# The six hash bits at each of these offsets select a bit; the higher bits select the word.
_BIT_PLACES, _WORD_PLACE = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set of well-mixed 64-bit hashes; lookups may return false positives."""

    words: np.ndarray

    @classmethod
    def of(
        cls, hashes: DataFrame, n_hashes: int, max_bytes: int = MAX_BYTES
    ) -> BloomFilter:
        """Build a filter from the bigint column ``hash``, sized for ``n_hashes`` distinct values."""
        n_words = _n_words(n_hashes, max_bytes)
        nonzero_words = _aggregate_filter_words(
            hashes, F.col("hash"), n_words
        ).toArrow()
        words = np.zeros(n_words, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask for unsigned ``hashes``, with possible false positives."""
        words = self.words[((hashes >> _WORD_PLACE) % len(self.words)).view(np.int64)]
        found = np.uint64(1)
        for shift in _BIT_PLACES:
            found = found & (words >> ((hashes >> shift) & 63))
        return found.astype(bool)


def split_by_bloom_filter(
    df: DataFrame, reference_df: DataFrame, key: str, max_bytes: int = MAX_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may match and rows that cannot.

    Keys are tested against a Bloom filter built from ``reference_df``.
    """
    key_hash = F.xxhash64(key)
    n_words = _n_words(reference_df.count(), max_bytes)
    words = F.broadcast(_aggregate_filter_words(reference_df, key_hash, n_words))
    packed = df.select(
        F.struct("*").alias("row"), _word_index(key_hash, n_words), _bit_mask(key_hash)
    )
    joined = packed.join(words, "word", "left")
    mask = F.col("mask")
    may_match = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).select("row.*"), joined.filter(~may_match).select(
        "row.*"
    )


def _n_words(n_hashes: int, max_bytes: int) -> int:
    return min(n_hashes // _HASHES_PER_WORD + 1, max(max_bytes // 8, 1))


def _word_index(key_hash: Column, n_words: int) -> Column:
    return (F.shiftrightunsigned(key_hash, _WORD_PLACE) % n_words).alias("word")


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_PLACES
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits).alias("mask")


def _aggregate_filter_words(df: DataFrame, key_hash: Column, n_words: int) -> DataFrame:
    return df.groupBy(_word_index(key_hash, n_words)).agg(
        F.bit_or(_bit_mask(key_hash)).alias("bits")
    )
