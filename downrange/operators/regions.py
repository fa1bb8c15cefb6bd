"""NumPy support for ``neighbors``: a k-d tree with median splits and per-node bounding boxes.

Built on a sample, the tree partitions a join. Built on one task's block, it prunes the search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Distances that are equal when rounded to this many decimals are treated as ties.
TIE_DECIMALS = 9

_TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS
_PAIRS_PER_STEP = 1 << 14
_TILE_SIZE = 192
_TILES_PER_SCAN = 4


class Points(NamedTuple):
    """Coordinates, one row per point. Points in the same ``group`` never match as neighbours."""

    at: np.ndarray
    group: np.ndarray | None = None


class Pairs(NamedTuple):
    """Parallel arrays of query indices, candidate indices and the distances between them."""

    query: np.ndarray = np.empty(0, np.int64)
    candidate: np.ndarray = np.empty(0, np.int64)
    distance: np.ndarray = np.empty(0)

    @classmethod
    def joined(cls, parts: list[Pairs]) -> Pairs:
        """Concatenate several sets of pairs."""
        return cls(*map(np.concatenate, zip(*parts)))

    def only(self, indexer: np.ndarray) -> Pairs:
        """Select pairs with a boolean mask or an index array."""
        return Pairs(*(values[indexer] for values in self))

    def ranks(self) -> np.ndarray:
        """Return each pair's 1-based rank within its query. A query's pairs must be contiguous."""
        _, starts, group = np.unique(self.query, return_index=True, return_inverse=True)
        return (np.arange(len(self.query)) - starts[group] + 1).astype(np.int32)


def widest_axis(points: np.ndarray) -> int:
    """Return the axis with the highest variance."""
    return np.argmax(np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), -1))


def clearest_axis(points: np.ndarray) -> int:
    """Return the axis that best combines balance and margin, so few points lie near the split."""

    def score_split(values: np.ndarray) -> float:
        n_left = _find_balanced_split(values)
        n_smaller_side = min(n_left, len(values) - n_left)
        # The gap between two adjacent samples is mostly noise, so measure over a wider window.
        offset = n_smaller_side // 8
        return n_smaller_side * (values[n_left + offset] - values[n_left - 1 - offset])

    return np.argmax([score_split(np.sort(values)) for values in points.T])


class SpatialTree:
    """A k-d tree over ``points`` with at most ``leaf_size`` points per leaf.

    Node 0 is the root and covers the whole space. An internal node n has children ``child[n]`` and
    ``child[n] + 1``. The bounding box of a node's points spans ``low[n]`` to ``high[n]``.
    """

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int,
        choose_split_axis: Callable[[np.ndarray], int] = widest_axis,
    ):
        node_members, boxes, splits = [np.arange(len(points))], [], []
        for node, members in enumerate(node_members):
            node_points = points[members]
            boxes.append((node_points.min(axis=0), node_points.max(axis=0)))
            if len(members) <= leaf_size:
                splits.append((0, 0.0, -1))
                continue
            axis = choose_split_axis(node_points)
            sort_order = np.argsort(node_points[:, axis])
            values = node_points[sort_order, axis]
            n_left = _find_balanced_split(values)
            splits.append(
                (axis, (values[n_left - 1] + values[n_left]) / 2, len(node_members))
            )
            node_members += np.split(members[sort_order], [n_left])
            node_members[node] = None
        self.low, self.high = map(np.array, zip(*boxes))
        self.axis, self.cut, self.child = map(np.array, zip(*splits))
        self.leaves = np.flatnonzero(self.child < 0)
        self.members = [node_members[leaf] for leaf in self.leaves]
        self.enough = np.zeros(len(node_members), dtype=bool)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while (point_idx := np.flatnonzero(self.child[nodes] >= 0)).size:
            parents = nodes[point_idx]
            nodes[point_idx] = self.child[parents] + (
                points[point_idx, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def refit(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray, enough: np.ndarray
    ):
        """Discard the sample and rebuild the boxes from the actual bounds of non-empty ``leaves``.

        ``enough`` flags the leaves with enough candidates to supply all neighbours of any query.
        """
        self.members = None
        self.low[:], self.high[:] = np.nan, np.nan
        self.low[leaves], self.high[leaves], self.enough[leaves] = low, high, enough
        for node in np.flatnonzero(self.child >= 0)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            self.low[node] = np.fmin(*self.low[children])
            self.high[node] = np.fmax(*self.high[children])
            self.enough[node] = self.enough[children].any()

    def leaves_within(
        self, points: np.ndarray, radius: np.ndarray, p: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (point, leaf) pairs whose box is within the point's radius.

        The farthest corner of a node with enough candidates is an upper bound on the neighbour
        distance, so a loose radius is tightened during the descent.
        """
        radius = radius.copy()
        stack = [(np.arange(len(points)), np.zeros(len(points), dtype=np.int64))]
        while stack:
            point_idx, nodes = stack.pop()
            if len(point_idx) > _PAIRS_PER_STEP:
                stack += zip(np.array_split(point_idx, 2), np.array_split(nodes, 2))
                continue
            below = self.low[nodes] - points[point_idx]
            above = points[point_idx] - self.high[nodes]
            has_enough = self.enough[nodes]
            np.minimum.at(
                radius,
                point_idx[has_enough],
                _vector_norm(np.minimum(below, above)[has_enough], p),
            )
            in_range = (
                _vector_norm(np.maximum(below, above).clip(min=0), p)
                <= radius[point_idx] + _TIE_MARGIN
            )
            point_idx = point_idx[in_range]
            nodes = nodes[in_range]
            is_leaf = self.child[nodes] < 0
            yield point_idx[is_leaf], nodes[is_leaf]
            if not is_leaf.all():
                children = self.child[nodes[~is_leaf], None] + (0, 1)
                stack.append((point_idx[~is_leaf].repeat(2), children.ravel()))


def nearest_in_block(
    queries: Points, candidates: Points, radius: np.ndarray, k: int, p: int
) -> Pairs:
    """Find each query's k nearest candidates within its radius; ties go to the lower index.

    A query's pairs are contiguous and sorted by distance. Both sides are split into tiles, and each
    query tile scans the candidate tiles, nearest first, until the rest are out of range.
    """
    tiles = SpatialTree(candidates.at, _TILE_SIZE)
    low = tiles.low[tiles.leaves]
    high = tiles.high[tiles.leaves]
    scan = _NeighborScan(queries, candidates, radius + _TIE_MARGIN, k, p)
    nearest = []
    for query_idx in SpatialTree(queries.at, _TILE_SIZE).members:
        coords = queries.at[query_idx]
        tile_distances = _box_distance(
            coords.min(axis=0), coords.max(axis=0), low, high, p
        )
        tile_order = np.argsort(tile_distances)
        matches = []
        for start in range(0, len(tile_order), _TILES_PER_SCAN):
            batch = tile_order[start : start + _TILES_PER_SCAN]
            query_idx = query_idx[scan.reach[query_idx] >= tile_distances[batch[0]]]
            if not query_idx.size:
                break
            coords = queries.at[query_idx, None]
            in_range = (
                _box_distance(coords, coords, low[batch], high[batch], p)
                <= scan.reach[query_idx, None]
            )
            if in_range.any():
                members = [tiles.members[tile] for tile in batch[in_range.any(axis=0)]]
                matches.append(
                    scan.pairs(query_idx[in_range.any(axis=1)], np.concatenate(members))
                )
        nearest.append(scan.keep_nearest(Pairs.joined(matches)))
    return Pairs.joined(nearest)


class _NeighborScan(NamedTuple):
    """State of a k-NN search. ``reach`` holds each query's radius and is tightened in place."""

    queries: Points
    candidates: Points
    reach: np.ndarray
    k: int
    p: int

    def pairs(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> Pairs:
        """Compare the given queries and candidates, returning the pairs that may be in range."""
        a = self.queries.at[query_idx]
        b = self.candidates.at[candidate_idx]
        lower_bound = _squared_distance_lower_bound(a - a[0], b - a[0])
        if self.queries.group is not None:
            lower_bound[
                self.queries.group[query_idx, None]
                == self.candidates.group[candidate_idx]
            ] = np.inf
        in_range = lower_bound < np.square(self.reach[query_idx, None])
        if np.count_nonzero(in_range) > 4 * self.k * len(a):
            # Compute exact distances for a shortlist first; the k-th prunes most other candidates.
            shortlist = np.argpartition(lower_bound, 2 * self.k, axis=1)[
                :, : 2 * self.k
            ]
            distances = _vector_norm(b[shortlist] - a[:, None], self.p)
            distances[np.isinf(np.take_along_axis(lower_bound, shortlist, axis=1))] = (
                np.inf
            )
            kth_distance = np.sort(distances, axis=1)[:, self.k - 1]
            self.reach[query_idx] = np.minimum(
                self.reach[query_idx], kth_distance + _TIE_MARGIN
            )
            in_range = lower_bound < np.square(self.reach[query_idx, None])
        i, j = np.divmod(np.flatnonzero(in_range), len(b))
        return Pairs(
            query_idx[i],
            candidate_idx[j],
            _vector_norm(b.take(j, axis=0) - a.take(i, axis=0), self.p),
        )

    def keep_nearest(self, matches: Pairs) -> Pairs:
        """Sort the in-range pairs by distance and keep the top k per query."""
        matches = matches.only(matches.distance <= self.reach[matches.query])
        rounded_distance = matches.distance.round(TIE_DECIMALS)
        matches = matches.only(
            np.lexsort((matches.candidate, rounded_distance, matches.query))
        )
        rank = np.arange(len(matches.query)) - np.searchsorted(
            matches.query, matches.query
        )
        return matches.only(rank < self.k)


def _squared_distance_lower_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lower-bound pairwise squared distances with one matrix product, allowing for rounding error.

    The bound is Euclidean. It also holds for Manhattan distance, which is never shorter.
    """
    a_squared, b_squared = (
        (1 - 1e-12) * np.square(coords).sum(axis=1) for coords in (a, b)
    )
    left = np.column_stack([-2 * a, a_squared, np.ones(len(a))])
    return left @ np.column_stack([b, np.ones(len(b)), b_squared]).T


def _find_balanced_split(values: np.ndarray) -> int:
    """Return the split index nearest the middle of sorted values that keeps duplicates together."""
    middle = len(values) // 2
    boundaries = (
        np.searchsorted(values, values[middle], side) for side in ("left", "right")
    )
    valid_splits = [int(idx) for idx in boundaries if 0 < idx < len(values)]
    return min(valid_splits, key=lambda idx: abs(idx - middle), default=middle)


def _box_distance(low, high, other_low, other_high, p: int) -> np.ndarray:
    """Return the minimum distance between axis-aligned bounding boxes."""
    return _vector_norm(
        np.maximum(np.maximum(other_low - high, low - other_high), 0), p
    )


def _vector_norm(vectors: np.ndarray, p: int) -> np.ndarray:
    if p == 1:
        return np.einsum("...i->...", np.abs(vectors))
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))
