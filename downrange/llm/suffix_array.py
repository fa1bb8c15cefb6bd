"""An enhanced suffix array over multiple strings, and a traversal that finds maximal repeats.

See Abouelhoda, Kurtz and Ohlebusch, *Replacing Suffix Trees with Enhanced Suffix Arrays*, 2004.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from downrange.llm.batches import mark_run_starts

# Prefix length for the initial sort. Each byte takes nine bits, to distinguish it from end of string.
_PREFIX_BYTES = 7

# Sentinel for the preceding byte of a group of suffixes when those bytes differ or one is missing.
_LEFT_DIVERSE = -1


class MaximalRepeat(NamedTuple):
    """A repeated substring that cannot be extended on either side without losing an occurrence."""

    length: int
    # Positions of all occurrences, and of the first occurrence.
    places: np.ndarray
    first: int
    # Later occurrences whose next byte differs from all earlier ones. Longer repeats cover the rest.
    branches: list[int]


def find_maximal_repeats(
    data: np.ndarray,
    offsets: np.ndarray,
    min_length: int,
    position_mask: np.ndarray | None = None,
) -> Iterator[MaximalRepeat]:
    """Yield the maximal repeats of the non-empty strings concatenated in ``data``.

    Suffixes with a common prefix form an LCP interval of the suffix array, and the intervals nest
    as a tree, which is traversed with a stack of open intervals. Every interval is right-maximal,
    and is a maximal repeat if it is also left-diverse. If ``position_mask`` is given, only the
    occurrences that start at a selected position are considered.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    suffix_lengths = suffix_lengths.astype(np.int32)
    prev_bytes = np.roll(data, 1).astype(np.int16)
    prev_bytes[offsets[:-1]] = _LEFT_DIVERSE
    suffix_array = build_suffix_array(data, suffix_lengths)
    prev_bytes = prev_bytes[suffix_array]
    prev_differs = mark_run_starts(prev_bytes) | (prev_bytes == _LEFT_DIVERSE)
    lcp = _build_lcp_array(data, suffix_lengths, suffix_array, prev_differs, min_length)
    if position_mask is not None:
        ranks = np.flatnonzero(position_mask[suffix_array])
        lcp = np.minimum.reduceat(lcp[: ranks[-1] + 1], np.append(0, ranks[:-1] + 1))
        suffix_array = suffix_array[ranks]
        prev_bytes = prev_bytes[ranks]
        prev_differs = mark_run_starts(prev_bytes) | (prev_bytes == _LEFT_DIVERSE)

    # Prune subtrees whose suffixes all have the same preceding byte: they have no maximal repeats.
    subtree = np.cumsum(lcp == 0, dtype=np.int32)
    is_diverse = np.zeros(len(data) + 1, bool)
    is_diverse[subtree[prev_differs & (lcp > 0)]] = True
    ranks = np.flatnonzero(is_diverse[subtree])
    suffix_array = suffix_array[ranks]
    next_lcp = np.roll(lcp[ranks], -1)

    # Each open interval is [depth, first rank, preceding byte, first position in each child].
    stack = [[0, 0, _LEFT_DIVERSE, []]]
    leaves = zip(suffix_array.data, prev_bytes[ranks].data, next_lcp.data)
    for rank, (first_pos, prev_byte, depth) in enumerate(leaves):
        start = rank
        while depth < stack[-1][0]:
            length, start, interval_prev_byte, child_positions = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else _LEFT_DIVERSE
            first_pos, *branches = sorted([first_pos, *child_positions])
            if prev_byte == _LEFT_DIVERSE:
                yield MaximalRepeat(
                    length, suffix_array[start : rank + 1], first_pos, branches
                )
        if depth > stack[-1][0]:
            stack.append([depth, start, prev_byte, [first_pos]])
        elif depth:
            stack[-1][3].append(first_pos)
            if stack[-1][2] != prev_byte:
                stack[-1][2] = _LEFT_DIVERSE


def build_suffix_array(data: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Sort all positions by their suffix of ``suffix_lengths`` bytes, breaking ties by position.

    Uses prefix doubling: each pass doubles the compared length and skips suffixes already sorted.
    """
    padded = np.append(data, np.zeros(_PREFIX_BYTES, np.uint8)).astype(np.uint16) + 1
    keys = np.zeros(len(data), np.int64)
    for offset in range(_PREFIX_BYTES):
        keys <<= 9
        keys |= padded[offset:][: len(data)] * (suffix_lengths > offset)
    slots = np.arange(len(data), dtype=np.int32)
    suffix_array = slots.copy()
    rank = slots.copy()
    positions = slots
    depth = _PREFIX_BYTES
    while len(slots):
        sort_order = np.argsort(keys, kind="stable")
        positions = positions[sort_order]
        is_group_start = mark_run_starts(keys[sort_order])
        suffix_array[slots] = positions
        rank[positions] = group = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(
            ~(is_group_start & np.roll(is_group_start, -1))
            & (suffix_lengths[positions] >= depth)
        )
        slots, positions = slots[tied], positions[tied]
        next_rank = (rank.take(positions + depth, mode="clip") + 1) * (
            suffix_lengths[positions] > depth
        )
        keys = group[tied].astype(np.int64) << 32 | next_rank
        depth *= 2
    return suffix_array


def _build_lcp_array(
    data: np.ndarray,
    suffix_lengths: np.ndarray,
    suffix_array: np.ndarray,
    prev_differs: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Return each suffix's LCP length with the one ranked before it, or 0 if below ``min_length``.

    If both have the same preceding byte, the LCP is one less than at the previous position, so only
    the other pairs are compared (Kärkkäinen, Manzini and Puglisi, *Permuted Longest-Common-Prefix
    Array*).
    """
    ranks = np.flatnonzero(prev_differs[1:]) + 1
    a = suffix_array[ranks]
    b = suffix_array[ranks - 1]
    long_enough = np.minimum(suffix_lengths[a], suffix_lengths[b]) >= min_length
    a, b = a[long_enough], b[long_enough]
    for offset in range(min_length - 1, -1, -8):
        is_equal = data[a + offset] == data[b + offset]
        a, b = a[is_equal], b[is_equal]

    # ends[i] is the end of the common prefix of the suffix at i, which is non-decreasing in i.
    ends = np.zeros(len(data), np.int32)
    for i, j, limit in zip(
        a.tolist(),
        b.tolist(),
        np.minimum(suffix_lengths[a], suffix_lengths[b]).tolist(),
    ):
        ends[i] = i + common_prefix_length(data[i : i + limit], data[j : j + limit])
    lcp = np.maximum.accumulate(ends)[suffix_array] - suffix_array
    return lcp * (lcp >= min_length)


def common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the length of the longest common prefix of two byte arrays."""
    a, b, n_matched = a[: len(b)], b[: len(a)], 0
    while n_matched < len(a):
        mismatches = (
            a[n_matched : 2 * n_matched + 1024] != b[n_matched : 2 * n_matched + 1024]
        )
        if mismatches[first_mismatch := mismatches.argmax()]:
            return n_matched + first_mismatch
        n_matched += len(mismatches)
    return n_matched
