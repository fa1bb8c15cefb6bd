"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty column of equal-length lists as a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_batch(columns: Mapping[str, np.ndarray]) -> pa.RecordBatch:
    """Build a record batch from arrays; matrices become list columns and masked values null."""
    return pa.record_batch(
        {name: _to_arrow(values) for name, values in columns.items()}
    )


def rows_to_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a possibly empty iterable of rows of Python values."""
    return pa.RecordBatch.from_struct_array(
        pa.array(map(tuple, rows), pa.struct(schema))
    )


def to_arrays(
    table: pa.Table | pa.RecordBatch, names: Iterable[str]
) -> list[np.ndarray]:
    """Convert the named columns of a non-empty table to NumPy; the inverse of ``to_batch``."""
    columns = (table[name] for name in names)
    return [
        to_matrix(c) if pa.types.is_nested(c.type) else np.asarray(c) for c in columns
    ]


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )
