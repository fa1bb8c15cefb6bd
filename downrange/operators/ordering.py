"""Order-dependent operators that never sort a whole table or group in a single task.

Rows are range partitioned and each partition is processed independently, with only a summary
carried over to the next. The partitions are checkpointed because range bounds are sampled and
would otherwise differ between evaluations. ``order`` must uniquely identify rows.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from downrange.operators.joins import skew_aware_join
from downrange.runtime import checkpoint

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def renumber(df: DataFrame, order: Sequence[Column | str], out: str) -> DataFrame:
    """Set ``out`` to consecutive row numbers 1..n by ``order``. The result is in that order."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = checkpoint(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})")[
        partition_id
    ]
    row_in_partition = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed.withColumn(out, partition_offset + row_in_partition).drop("_place")


def rank_descending(df: DataFrame, value: str, key: str, out: str) -> DataFrame:
    """Set ``out`` to the rank by descending ``value``, like SQL RANK. ``key`` must be unique."""
    numbered = renumber(df, [F.desc(value), F.asc(key)], "_number")
    ranks = numbered.groupBy(value).agg(F.min("_number").alias(out))
    return skew_aware_join(numbered, ranks, value, "left").select(*df.columns, out)


def add_running_totals_and_lags(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and lagged values within each group, for groups of any size.

    Args:
        totals: maps output columns to integer expressions to sum over all preceding rows,
            excluding the current one. The first row of a group gets 0.
        previous: maps output columns to expressions to lag by one row. The first row of a group
            gets null.
    """
    totals, previous = totals or {}, previous or {}
    range_df = df.repartitionByRange(*by, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = checkpoint(range_df).withColumn("_group", F.struct(*by))

    summaries = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in totals.items()),
        *(
            F.max_by(expr, F.struct(*order)).alias(name)
            for name, expr in previous.items()
        ),
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carry_in = F.struct(
        *(
            F.sum(name).over(_preceding_rows(group_window)).alias(name)
            for name in totals
        ),
        *(F.lag(name).over(group_window).alias(name) for name in previous),
    )
    # Only a partition's first group can start in an earlier one: at most one row per partition.
    carry_df = summaries.select(
        "_group",
        "_slice",
        F.when(F.row_number().over(group_window) > 1, carry_in).alias("_carry"),
    ).filter(F.col("_carry").isNotNull())

    row_window = Window.partitionBy("_group", "_slice").orderBy(*order)
    carry = F.col("_carry")
    is_first_row = F.row_number().over(row_window) == 1
    new_columns = {
        name: F.zeroifnull(carry[name])
        + F.zeroifnull(F.sum(expr).over(_preceding_rows(row_window)))
        for name, expr in totals.items()
    } | {
        name: F.when(is_first_row, carry[name]).otherwise(F.lag(expr).over(row_window))
        for name, expr in previous.items()
    }
    joined = partitioned.join(F.broadcast(carry_df), ["_group", "_slice"], "left")
    return joined.withColumns(new_columns).drop("_group", "_slice", "_carry")


def align_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[str],
    right_order: Sequence[str],
    out: str = "position",
) -> DataFrame:
    """Join ``left`` and ``right`` by row position, storing the position in ``out``.

    The order columns are dropped. Raises ``ValueError`` if the row counts differ, since every pair
    could then be misaligned.
    """
    left = renumber(left, left_order, "_position").drop(*left_order)
    right = renumber(right, right_order, "_position").drop(*right_order)
    n_left, n_right = left.count(), right.count()
    if n_left != n_right:
        raise ValueError(f"cannot pair {n_left} rows with {n_right} rows by position")
    return left.join(right, "_position").withColumnRenamed("_position", out)


def head_rows(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order``; each task keeps only its local top ``n``."""
    return df.orderBy(order).limit(n)


def tail_rows(df: DataFrame, order: str, n: int = 10) -> DataFrame:
    """Return the last ``n`` rows by ``order``, in ascending order."""
    return df.orderBy(F.desc(order)).limit(n).orderBy(order)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
