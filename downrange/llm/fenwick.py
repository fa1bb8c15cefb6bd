"""A Fenwick tree (binary indexed tree) with vectorized queries.

See Fenwick, *A New Data Structure for Cumulative Frequency Tables*, 1994.
"""

import numpy as np


class FenwickTree:
    """Column-wise prefix sums over a matrix of non-negative ``counts``, with one row per item.

    Node i (1-based) stores the sum of the ``i & -i`` items ending at item i.
    """

    def __init__(self, counts: np.ndarray):
        self._n_items, self._width = counts.shape
        self._nodes = np.vstack([np.zeros(self._width, np.int64), counts])
        for level in range(self._n_items.bit_length() - 1):
            step = 1 << level
            parents = self._nodes[2 * step :: 2 * step]
            parents += self._nodes[step :: 2 * step][: len(parents)]

    def sums_before(self, indices: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums at each of the 0-based ``indices``."""
        sums = np.zeros((len(indices), self._width), np.int64)
        while indices.any():
            sums += self._nodes[indices]
            indices = indices & (indices - 1)
        return sums

    def descend(
        self, column: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the first item at which a column's prefix sum reaches each target, by binary lifting.

        Returns:
            The item indices, and the exclusive prefix sums of all columns at those indices.
        """
        indices = np.zeros(len(targets), np.int64)
        sums = np.zeros((len(targets), self._width), np.int64)
        for level in reversed(range(self._n_items.bit_length())):
            next_indices = indices + (1 << level)
            next_sums = sums + self._nodes.take(next_indices, axis=0, mode="clip")
            below_target = (next_indices <= self._n_items) & (
                next_sums[:, column] < targets
            )
            indices[below_target], sums[below_target] = (
                next_indices[below_target],
                next_sums[below_target],
            )
        return indices, sums
