"""Row filters and column reshaping. All are narrow transformations, so none causes a shuffle."""

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from downrange.functions.dates import parse_iso_timestamp, to_utc_date
from downrange.functions.text import column


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the listed columns in order, treating names such as 'Flight No.' literally."""
    return df.select([column(name) for name in columns])


def conform_columns(
    df: DataFrame, drop: Sequence[str], add: Mapping[str, str]
) -> DataFrame:
    """Drop the ``drop`` columns and append any missing ``add`` columns as typed nulls."""
    retained = [name for name in df.columns if name not in drop]
    missing = [
        F.lit(None).cast(dtype).alias(name)
        for name, dtype in add.items()
        if name not in retained
    ]
    return df.select(*map(column, retained), *missing)


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Recursively flatten structs into columns named by field path. Arrays are left as is."""

    def iter_leaf_fields(
        path: str, value: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaf_fields(
                    path + sep + field.name, value[field.name], field.dataType
                )
        else:
            yield path, value

    flat_columns = {}
    for field in df.schema:
        for path, value in iter_leaf_fields(
            field.name, column(field.name), field.dataType
        ):
            if path in flat_columns:
                raise ValueError(
                    f"two fields flatten to {path!r}; choose another separator"
                )
            flat_columns[path] = value.alias(path)
    return df.select(list(flat_columns.values()))


def filter_array_size(df: DataFrame, columns: Sequence[str], n: int = 1) -> DataFrame:
    """Keep rows where every listed array column has exactly ``n`` elements."""
    for name in columns:
        df = df.filter(F.array_size(column(name)) == n)
    return df


def filter_until(df: DataFrame, name: str, cutoff: dt.date) -> DataFrame:
    """Keep rows dated on or before ``cutoff``."""
    return df.filter(column(name) <= cutoff)


def exclude_value(df: DataFrame, name: str, value: object) -> DataFrame:
    """Drop rows where the column equals ``value``. Nulls are kept."""
    return df.filter(column(name).isNull() | ~column(name).eqNullSafe(value))


def unwrap_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each array with its first element, or null if it is empty."""
    return df.withColumns({name: F.get(column(name), 0) for name in columns})


def utc_date(df: DataFrame, name: str, out: str) -> DataFrame:
    """Add ``out`` with the UTC date of an ISO 8601 string column, or null if parsing fails."""
    return df.withColumn(out, to_utc_date(parse_iso_timestamp(column(name))))


def extract_fields(
    df: DataFrame, struct_col: str, field_to_column: Mapping[str, str]
) -> DataFrame:
    """Extract fields of a struct column into top-level columns named by ``field_to_column``."""
    return df.withColumns(
        {name: column(struct_col)[field] for field, name in field_to_column.items()}
    )
