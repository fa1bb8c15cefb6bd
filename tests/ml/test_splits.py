import hashlib

import pytest
from pyspark.sql import functions as F

from downrange.ml import splits
from downrange.ml.features import standardize
from tests.support.compare import assert_same_rows


def lowest_ids_by_hash(n_rows: int, seed: int, count: int) -> list[tuple]:
    sorted_ids = sorted(
        range(n_rows), key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).digest()
    )
    return [(row_id,) for row_id in sorted_ids[:count]]


@pytest.mark.parametrize(
    ("n_rows", "share", "n_test"),
    [(90, 0.2, 18), (91, 0.2, 19), (100, 0.07, 7), (1, 0.2, 1), (0, 0.2, 0)],
)
def test_split_sizes_are_exact(spark, n_rows, share, n_test):
    split_df = splits.train_test_split(
        spark.range(n_rows).toDF("row_id"), share, seed=7
    )
    assert_same_rows(
        splits.part(split_df, "test"), lowest_ids_by_hash(n_rows, 7, n_test)
    )
    assert splits.part(split_df, "train").count() == n_rows - n_test


def test_split_refines_cutoff_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(splits, "_ROWS_TO_FETCH", 1)
    split_df = splits.train_test_split(spark.range(30_000).toDF("row_id"))
    assert_same_rows(
        splits.part(split_df, "test"), lowest_ids_by_hash(30_000, splits.SEED, 6000)
    )


@pytest.mark.parametrize("first_class", [0, 1])
def test_stratified_folds_allocate_classes_in_order_of_appearance(spark, first_class):
    label = F.when(F.col("id") < 4, first_class).otherwise(1 - first_class)
    examples = spark.range(9).select(F.col("id").alias("row_id"), label.alias("class"))
    folds_df = splits.assign_stratified_folds(examples, n_folds=3).orderBy("row_id")
    assert [row.fold for row in folds_df.collect()] == [0, 0, 1, 2, 0, 1, 1, 2, 2]


def test_standardize_uses_population_stddev_and_zeroes_constant_features(spark):
    examples = spark.createDataFrame(
        [([value, 0.1],) for value in (1.0, 2.0, 3.0)], ["features"]
    )
    z_scores = sorted(
        row.features for row in standardize(examples, ["a", "b"]).collect()
    )
    assert [a for a, _ in z_scores] == pytest.approx([-1.224745, 0, 1.224745])
    assert [b for _, b in z_scores] == [0, 0, 0]
