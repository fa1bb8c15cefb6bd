"""Shingle sets, their segment signatures and their exact overlaps, for use inside tasks."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from downrange.llm.batches import (
    HASH_MULTIPLIER,
    NOT_SPACE,
    lengths_to_offsets,
    unflatten_bytes,
    hash_words,
    offsets_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    scramble,
    split_words,
)

# Band b holds the set sizes from _BAND_STARTS[b] up to the next start, half as large again.
_BAND_STARTS = np.unique([3**power // 2**power for power in range(64)])

# Overlaps are counted over this many shingles at a time.
_MATRIX_COLUMNS = 2048


class BandAssignments(NamedTuple):
    """The bands in which sets meet their partners: their own, and those of all smaller partners."""

    row: np.ndarray
    band: np.ndarray
    is_own: np.ndarray
    n_segments: np.ndarray
    # The most shingles in which the set can differ from any partner there, and from a smaller one.
    distance: np.ndarray
    distance_down: np.ndarray


class Signatures(NamedTuple):
    """The hashes of the segments of all seats, and of each segment less one of its shingles."""

    whole: np.ndarray
    seat: np.ndarray
    is_empty: np.ndarray
    less_one: np.ndarray
    # For each of ``less_one``, its segment's place in ``whole``.
    source: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``words``-word shingles are similar from a Jaccard index of ``percent`` on."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Give the sorted hashes of each text's distinct shingles, and the bounds of the sets."""
        padded, starts, bounds = self._lay_out(*hash_words(texts, NOT_SPACE))
        hashes = np.zeros(len(padded) - self.words + 1, np.uint64)
        for place in range(self.words):
            hashes += padded[place:][: len(hashes)]
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        hashes = hashes[starts]
        for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[first:end].sort()
        is_new = np.append(mark_run_starts(hashes), True)
        is_new[bounds] = True
        kept = np.flatnonzero(is_new[:-1])
        return hashes[kept], np.searchsorted(kept, bounds)

    def seats(self, sizes: np.ndarray) -> BandAssignments:
        """Seat non-empty sets of these sizes. A pair meets in the band of its smaller set."""
        own = np.searchsorted(_BAND_STARTS, sizes, "right") - 1
        lowest = (
            np.searchsorted(_BAND_STARTS, -(-sizes * self.percent // 100), "right") - 1
        )
        n_seats = np.where(sizes > 0, own - lowest + 1, 0)
        row = np.repeat(np.arange(len(sizes)), n_seats)
        band = concat_ranges(lowest, n_seats)
        size = sizes[row]
        top = _BAND_STARTS[band + 1] - 1
        is_own = band == own[row]
        widest = self._distance(top, top * 100 // self.percent)
        return BandAssignments(
            row,
            band,
            is_own,
            # One more than the distance would do; the rest lets a set pass over common segments.
            widest + widest // 10 + 3,
            self._distance(size, np.where(is_own, size * 100 // self.percent, top)),
            self._distance(size, np.minimum(size, top)),
        )

    def reach(self, sizes: np.ndarray, n_lone: np.ndarray) -> np.ndarray:
        """Give the largest size of a partner of sets that share all but ``n_lone`` shingles."""
        return (sizes - n_lone) * (100 + self.percent) // self.percent - sizes

    def overlaps(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Compare the texts marked ``left`` with those marked ``right``, word by word.

        Returns:
            For each similar pair its two rows, and the sizes of its intersection and union.
        """
        words = split_words(texts, NOT_SPACE)
        padded, starts, bounds = self._lay_out(words.codes + 1, words.bounds)
        spelled = np.lib.stride_tricks.sliding_window_view(padded, self.words)[starts]
        width = self.words * padded.itemsize
        coded = unflatten_bytes(
            spelled.ravel().view(np.uint8), np.arange(len(starts) + 1) * width
        )
        cells = coded.dictionary_encode().indices.to_numpy() * np.int64(
            len(texts)
        ) + offsets_to_parent_indices(bounds)
        cells.sort()
        shingle, row = np.divmod(cells[mark_run_starts(cells)], len(texts))
        sizes = np.bincount(row, minlength=len(texts))

        is_shared = np.bincount(shingle) > 1
        kept = is_shared[shingle]
        row = row[kept]
        column = (np.cumsum(is_shared) - 1)[shingle[kept]]
        left = np.flatnonzero(left)
        right = np.flatnonzero(right)
        n_shared = is_shared.sum()
        common = np.zeros((len(left), len(right)), np.int64)
        for first in range(0, n_shared, _MATRIX_COLUMNS):
            part = slice(*np.searchsorted(column, [first, first + _MATRIX_COLUMNS]))
            holds = np.zeros(
                (len(texts), min(n_shared - first, _MATRIX_COLUMNS)), np.float32
            )
            holds[row[part], column[part] - first] = 1
            common += (holds[left] @ holds[right].T).astype(np.int64)
        union = sizes[left, None] + sizes[right] - common
        i, j = np.nonzero(
            (100 * common >= self.percent * union) & (left[:, None] != right)
        )
        return left[i], right[j], common[i, j], union[i, j]

    def _distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Give the largest symmetric difference of two similar sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _lay_out(
        self, values: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Put zeros after each text's word values, so that a short text is one padded shingle.

        Returns:
            The padded values, the starts of all shingles in them, and each text's bounds in those.
        """
        n_words = np.diff(bounds)
        n_shingles = np.where(
            n_words > self.words, n_words - self.words + 1, n_words > 0
        )
        padded = np.insert(values, np.repeat(bounds[1:], self.words), 0)
        firsts = bounds[:-1] + self.words * np.arange(len(n_words))
        return padded, concat_ranges(firsts, n_shingles), lengths_to_offsets(n_shingles)


def compute_signatures(
    hashes: np.ndarray, bounds: np.ndarray, seats: BandAssignments
) -> Signatures:
    """Hash each seated set's shingles into its band's segments, and sign the segments.

    A signature is a sum of hashes, so that leaving a shingle out is a subtraction.
    """
    sizes = np.diff(bounds)[seats.row]
    segment_bounds = lengths_to_offsets(seats.n_segments)
    shingles = hashes[concat_ranges(bounds[seats.row], sizes)]
    shares = (shingles >> np.uint64(34)).view(np.int64) * np.repeat(
        seats.n_segments, sizes
    )
    source = np.repeat(segment_bounds[:-1], sizes) + (shares >> 30)
    seat = offsets_to_parent_indices(segment_bounds)
    names = scramble((concat_ranges(1, seats.n_segments) << 8) + seats.band[seat])
    whole = names.copy()
    np.add.at(whole, source, shingles)
    less_one = whole[source] - shingles
    return Signatures(
        whole.view(np.int64), seat, whole == names, less_one.view(np.int64), source
    )


def compute_spanning_edges(
    a: np.ndarray, b: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace links between rows by fewer that connect the same: each row to its group's first."""
    roots = np.arange(n_rows)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[a] != roots[b]
        a, b = roots[a[apart]], roots[b[apart]]
    linked = np.flatnonzero(roots != np.arange(n_rows))
    return linked, roots[linked]
