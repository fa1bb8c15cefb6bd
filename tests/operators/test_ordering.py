import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from downrange.operators.ordering import (
    align_by_position,
    add_running_totals_and_lags,
    rank_descending,
    renumber,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(params=["1", "7", "40"])
def rows(request, spark, setting):
    """Rows with a skewed group, a null group and null values, at several shuffle partition counts."""
    id_col = F.col("id")
    group = F.when(id_col % 3 == 0, 0).when(id_col % 7 > 0, id_col % 50)
    value = F.when(id_col % 5 > 0, id_col * 7919 % 13)
    with (
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting("spark.sql.shuffle.partitions", request.param),
    ):
        yield spark.range(500).select("id", group.alias("group"), value.alias("value"))


def test_row_numbers_match_global_window(rows):
    order_by = [F.asc_nulls_last("value"), F.desc("id")]
    expected = rows.withColumn("number", F.row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(renumber(rows, order_by, "number"), expected)


def test_ranks_match_global_window(rows):
    non_null_df = rows.dropna(subset="value")
    expected = non_null_df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("value")))
    )
    assert_same_rows(rank_descending(non_null_df, "value", "id", "rank"), expected)


def test_running_totals_and_lags_match_partitioned_window(rows):
    window = Window.partitionBy("group").orderBy("id")
    preceding_sum = F.sum("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.select(
        "*", F.zeroifnull(preceding_sum), F.lag("value").over(window)
    )
    value = F.col("value")
    assert_same_rows(
        add_running_totals_and_lags(
            rows, ["group"], ["id"], {"sum": value}, {"last": value}
        ),
        expected,
    )


def test_align_by_position_requires_equal_row_counts(spark):
    left = spark.createDataFrame(
        [(30, "c"), (10, "a"), (20, "b")], "place int, letter string"
    )
    right = spark.createDataFrame([(2, 0), (1, 1), (3, 1)], "line int, label int")
    aligned_df = align_by_position(left, right, ["place"], ["line"])
    assert_same_rows(aligned_df, [(1, "a", 1), (2, "b", 0), (3, "c", 1)])
    with pytest.raises(ValueError, match="3 rows with 2 rows"):
        align_by_position(left, right.limit(2), ["place"], ["line"])
