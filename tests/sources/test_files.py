import pytest
from downrange.sources.tables import SchemaError, validate_schema


def test_validate_schema_allows_extra_fields_and_reports_all_mismatches(spark):
    df = spark.createDataFrame(
        [], "a int, extra int, items array<struct<x: int, extra: int>>"
    )
    assert validate_schema(df, "a int, items array<struct<x: int>>", "t") is df
    with pytest.raises(
        SchemaError, match="t: a is int, not string; b is missing; items is"
    ):
        validate_schema(df, "a string, b int, items array<struct<y: int>>", "t")
