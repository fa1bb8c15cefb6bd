"""Fault tolerance tests: results must not depend on executor-local state."""

import pytest

from downrange.ml.training_set import TrainingSet
from downrange.plans.launches import cores, table
from downrange.plans.models import fitting
from downrange.plans.sites import surroundings
from tests.support.compare import assert_same_rows, records


@pytest.mark.parametrize(
    "job", [table.launch_table, cores.core_reuse_history, surroundings.nearest_features]
)
def test_result_is_readable_after_executor_loss(spark, tiny_dir, lose_executor, job):
    result_df = job(spark, tiny_dir)
    expected_rows = records(result_df)
    lose_executor()
    assert_same_rows(result_df, expected_rows)


def test_training_recovers_from_executor_loss_before_every_pass(
    spark, tiny_dir, lose_executor, monkeypatch
):
    expected_df = fitting.kernel_svm_predictions(spark, tiny_dir)
    original_map = TrainingSet.map

    def map_after_executor_loss(*args):
        lose_executor()
        return original_map(*args)

    monkeypatch.setattr(TrainingSet, "map", map_after_executor_loss)
    assert_same_rows(fitting.kernel_svm_predictions(spark, tiny_dir), expected_df)
