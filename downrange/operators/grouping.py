"""Aggregations. All use map-side partial aggregation, so a hot key shuffles one row per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.operators.missing import is_missing


def row_count(df: DataFrame, by: Sequence[str] = (), out: str = "n_rows") -> DataFrame:
    """Count the rows in each group, or in the whole DataFrame if ``by`` is empty."""
    return df.groupBy(*by).agg(F.count("*").alias(out))


def first_non_missing(df: DataFrame, name: str, order: str) -> Column:
    """Return an aggregate for a column's first non-null, non-NaN value, ordered by ``order``."""
    return F.min_by(name, F.when(~is_missing(df, name), F.col(order))).alias(name)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key, taking each column's first non-missing value separately."""
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(*(first_non_missing(df, name, order) for name in columns))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any extra aggregates in ``aggs``."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_newest"), *aggs
    )
    return latest.select(*keys, "_newest.*", *latest.columns[len(keys) + 1 :])


def success_counts(label: str) -> list[Column]:
    """Return the ``n_launches`` and ``n_success`` aggregates; only label 1 is a success."""
    return [
        F.count("*").alias("n_launches"),
        F.count_if(F.col(label) == 1).alias("n_success"),
    ]


def success_rate(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Return launch, success and failure counts and the success rate for each non-null key."""
    counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(*success_counts(label))
    launches = F.col("n_launches")
    successes = F.col("n_success")
    return counts.withColumns(
        {"n_failure": launches - successes, "success_rate": successes / launches}
    )
