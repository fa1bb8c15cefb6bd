"""Kernel approximation using a small set of landmark rows, so training is linear in the row count.

A model scores a row by its kernel values against the landmarks (Williams and Seeger, *Using the
Nyström Method to Speed Up Kernel Machines*, 2001). All training rows still contribute to the loss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KERNELS = ("linear", "rbf", "poly", "sigmoid")
NUM_LANDMARKS = 256

_MIN_EIGENVALUE = 1e-10
_MIN_EXPONENT = -60.0

# Above this value, tanh is exactly 1 in double precision.
_TANH_SATURATION = 20.0

# With a large gamma most kernel values saturate. Computing only the unsaturated values is faster
# when they make up less than this fraction.
_SPARSITY_THRESHOLD = 0.2

_ROWS_PER_CHUNK = 32


@dataclass(frozen=True, eq=False)
class Basis:
    """A model's feature map: either the raw features or kernel values against the landmarks."""

    kernel: str = "linear"
    gamma: float | None = None
    landmarks: np.ndarray | None = None

    def __post_init__(self):
        if self.kernel not in KERNELS:
            raise ValueError(f"kernel must be one of {KERNELS}, not {self.kernel!r}")

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Map each row of ``x`` into this basis."""
        if self.kernel == "linear":
            return x
        if self.kernel == "rbf":
            # Append the squared norms so that one matrix product yields the squared distances.
            x_sq_norms, landmark_sq_norms = (
                np.vecdot(points, points) for points in (x, self.landmarks)
            )
            rows = np.column_stack([x, x_sq_norms, np.ones_like(x_sq_norms)])
            columns = np.vstack(
                [
                    2 * self.landmarks.T,
                    -np.ones_like(landmark_sq_norms),
                    -landmark_sq_norms,
                ]
            )
            exponents = rows @ (self.gamma * columns)
            return _clipped_exp_in_place(exponents)
        products = x @ (self.gamma * self.landmarks.T)
        if self.kernel == "poly":
            return _cube_in_place(products)
        return _tanh_in_place(products)

    def unit_directions(self, n_features: int) -> np.ndarray:
        """Return a matrix whose columns are weight vectors orthonormal under the kernel norm.

        The sigmoid kernel is indefinite; directions with negative eigenvalues have no norm and are
        set to zero.
        """
        if self.kernel == "linear":
            return np.eye(n_features)
        eigenvalues, eigenvectors = np.linalg.eigh(self.expand(self.landmarks))
        is_positive = eigenvalues > _MIN_EIGENVALUE * np.abs(eigenvalues).max()
        return eigenvectors / np.sqrt(np.where(is_positive, eigenvalues, np.inf))


def _cube_in_place(products: np.ndarray) -> np.ndarray:
    """Cube in place, in chunks, because a full-size temporary costs more than the arithmetic."""
    for start in range(0, len(products), _ROWS_PER_CHUNK):
        chunk = products[start : start + _ROWS_PER_CHUNK]
        chunk *= np.square(chunk)
    return products


def _clipped_exp_in_place(exponents: np.ndarray) -> np.ndarray:
    """Apply exp in place. Clipping avoids subnormal numbers, which slow all later arithmetic."""
    if not _is_sparse(exponents[::_ROWS_PER_CHUNK] > _MIN_EXPONENT):
        return np.exp(exponents.clip(_MIN_EXPONENT, 0.0, out=exponents), out=exponents)
    unsaturated = np.flatnonzero(~(exponents <= _MIN_EXPONENT))
    values = np.exp(exponents.take(unsaturated).clip(max=0.0))
    exponents.fill(np.exp(_MIN_EXPONENT))
    exponents.put(unsaturated, values)
    return exponents


def _tanh_in_place(products: np.ndarray) -> np.ndarray:
    """Apply tanh in place."""
    if not _is_sparse(np.abs(products[::_ROWS_PER_CHUNK]) < _TANH_SATURATION):
        return np.tanh(products, out=products)
    unsaturated = np.flatnonzero(
        (products > -_TANH_SATURATION) & (products < _TANH_SATURATION)
    )
    values = np.tanh(products.take(unsaturated))
    products.clip(-1.0, 1.0, out=products).put(unsaturated, values)
    return products


def _is_sparse(mask: np.ndarray) -> bool:
    return np.count_nonzero(mask) < _SPARSITY_THRESHOLD * mask.size
