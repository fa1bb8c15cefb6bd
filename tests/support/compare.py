"""Compare results as multisets of rows, allowing only for floating-point error."""

import datetime as dt
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert expected, "the comparison would be empty"
    assert df.columns == list(expected[0])
    assert_same_rows(df, expected)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, ignoring row order.

    Accepts DataFrames or lists of dicts or tuples. Columns are compared by position.
    """
    actual, expected = (_sorted_rows(rows) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | list) -> list[tuple]:
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    tuples = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]
    return sorted(tuples, key=lambda row: (_sort_key(row, None), _sort_key(row, 6)))


def _sort_key(value, digits: int | None) -> str:
    """Return a string sort key, with floats rounded to ``digits`` places or masked if it is None."""
    if isinstance(value, (list, tuple)):
        return str([_sort_key(item, digits) for item in value])
    if isinstance(value, float):
        return f"{value + 0.0:.{digits}f}" if digits else "float"
    return repr(value.timestamp() if isinstance(value, dt.datetime) else value)


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)
