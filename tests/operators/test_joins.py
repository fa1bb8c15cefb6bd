import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from downrange.operators.joins import skew_aware_join, lookup_join
from tests.support.compare import assert_same_rows


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows have key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(3000).select(F.col("id").alias("fact"), key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.range(0, 3000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(no_broadcast, facts, dimension, how):
    salted_df = skew_aware_join(facts, dimension, "key", how, rows_per_split=50)
    assert_same_rows(salted_df, facts.join(dimension, "key", how))


def test_salted_join_handles_skew_on_both_sides(no_broadcast, facts):
    left = facts.filter("fact < 300")
    right = left.withColumnRenamed("fact", "other")
    salted_df = skew_aware_join(
        left, right, "key", right_repeats=True, rows_per_split=20
    )
    assert_same_rows(salted_df, left.join(right, "key"))


def test_hot_key_is_spread_across_partitions(no_broadcast, setting, facts, dimension):
    with setting("spark.sql.adaptive.enabled", "false"):
        joined_df = skew_aware_join(facts, dimension, "key", "left", rows_per_split=10)
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 3000 / 5


def test_strict_lookup_raises_on_unmatched_keys_but_allows_null_keys(spark):
    dimension = spark.createDataFrame([("a", "Ann")], "id string, name string")
    facts = spark.createDataFrame([("a",), (None,), ("b",)], "key string")

    def run_strict_lookup(df):
        return lookup_join(df, dimension, "key", {"name": "who"}, on_missing="error")

    assert_same_rows(run_strict_lookup(facts.limit(2)), [("a", "Ann"), (None, None)])
    with pytest.raises(PySparkException, match="unknown key: b"):
        run_strict_lookup(facts).collect()
