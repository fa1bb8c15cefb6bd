"""Count and impute missing values: null in any column, and NaN in floating-point columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from downrange.functions.numbers import nan_to_null
from downrange.functions.text import column


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a boolean expression that is true where the named column is null or NaN."""
    is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return (nan_to_null(column(name)) if is_float else column(name)).isNull()


def count_missing(df: DataFrame, name: str) -> Column:
    """Return an aggregate that counts the missing values in the named column."""
    return F.count_if(is_missing(df, name))


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``n_rows`` and ``n_missing`` for every column, in a single pass."""
    column_stats = [
        F.struct(F.lit(name).alias("column_name"), count_missing(df, name).alias("n"))
        for name in df.columns
    ]
    counts = df.agg(
        F.count("*").alias("n_rows"), F.array(column_stats).alias("columns")
    )
    return counts.select("n_rows", F.inline("columns")).select(
        "column_name", "n_rows", F.col("n").alias("n_missing")
    )


def column_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the mean of each column's non-missing values, null if it has none."""
    return df.agg(*(F.avg(_to_nullable_double(name)).alias(name) for name in columns))


def fill_missing(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill missing values from the per-column ``values``, casting those columns to double."""
    return df.withColumns(
        {
            name: F.coalesce(_to_nullable_double(name), F.lit(value))
            for name, value in values.items()
        }
    )


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the column mean. Eagerly scans ``df`` once for the means."""
    return fill_missing(df, column_mean(df, columns).first().asDict())


def _to_nullable_double(name: str) -> Column:
    return nan_to_null(column(name).cast("double"))
