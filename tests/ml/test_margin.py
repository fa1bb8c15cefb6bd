import numpy as np
import pytest

from downrange.ml import training_set
from downrange.ml.training_set import TrainingSet
from downrange.runtime import checkpoint

X = np.random.default_rng(3).normal(size=(300, 2))


@pytest.fixture
def examples_with(spark):
    def make_examples_df(labels: np.ndarray):
        rows = [
            (i, x, int(label)) for i, (x, label) in enumerate(zip(X.tolist(), labels))
        ]
        return spark.createDataFrame(
            rows, "row_id bigint, features array<double>, class int"
        )

    return make_examples_df


def test_partial_sums_from_many_tasks_are_aggregated_in_stages(
    examples_with, monkeypatch
):
    monkeypatch.setattr(training_set, "_SUMS_PER_TASK", 3)
    with TrainingSet(examples_with(np.ones(len(X))), task_rows=20) as training:
        assert training.n_tasks == 15
        assert training.total(lambda block: block.x.sum(axis=0)) == pytest.approx(
            X.sum(axis=0)
        )
