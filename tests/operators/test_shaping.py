from math import nan

import pytest

from downrange.operators import grouping, missing, shaping
from tests.support.compare import assert_same_rows


def test_flattens_nested_structs(spark):
    schema = (
        "`a.b` struct<c: struct<`d.e`: int>, list: array<struct<x: int>>>, plain int"
    )
    flat_df = shaping.flatten_structs(
        spark.createDataFrame([(((1,), [(2,)]), 3), (None, 4)], schema)
    )
    assert flat_df.columns == ["a.b.c.d.e", "a.b.list", "plain"]
    assert_same_rows(flat_df, [(1, [{"x": 2}], 3), (None, None, 4)])


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        shaping.flatten_structs(
            spark.createDataFrame([], "a struct<b: int>, a_b int"), "_"
        )


def test_conform_columns_handles_special_characters_in_names(spark):
    df = spark.createDataFrame([("1", "x")], ["Flight No.", "Date and time ( )"])
    target_schema = {"Flight No.": "string", "Date": "date"}
    conformed_df = shaping.conform_columns(
        df, drop=["Date and time ( )"], add=target_schema
    )
    assert conformed_df.dtypes == list(target_schema.items())
    assert_same_rows(
        shaping.select_columns(conformed_df, ["Date", "Flight No."]), [(None, "1")]
    )


def test_imputation_preserves_mean_without_integer_truncation(spark):
    rows = [(100.0, 1, None), (None, 2, nan), (300.0, None, None), (nan, None, None)]
    df = spark.createDataFrame(rows, "mass double, block int, unknown double")
    assert_same_rows(
        missing.null_counts(df), [("mass", 4, 2), ("block", 4, 2), ("unknown", 4, 4)]
    )
    imputed_df = missing.impute_mean(df, df.columns)
    expected = [
        (100.0, 1.0, None),
        (200.0, 2.0, None),
        (300.0, 1.5, None),
        (200.0, 1.5, None),
    ]
    assert_same_rows(imputed_df, expected)
    assert_same_rows(
        missing.column_mean(imputed_df, df.columns), missing.column_mean(df, df.columns)
    )


def test_first_per_group_takes_first_non_missing_value_per_column(spark):
    rows = [(2, "a", 5.0, 20.0), (1, "a", nan, 10.0), (0, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "row_id int, site string, lat double, lon double")
    first_values_df = grouping.first_per_group(df, ["site"], "row_id", ["lat", "lon"])
    assert_same_rows(first_values_df, [("a", 5.0, 10.0)])
