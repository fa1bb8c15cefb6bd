from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from downrange.ml.features import standardize
from downrange.ml.trees import fit_decision_tree
from downrange.runtime import create_local_df
from tests.support.compare import assert_same_rows

RNG = np.random.default_rng(4)
X = np.column_stack(
    [RNG.normal(size=(240, 3)), RNG.integers(3, size=(240, 2)), np.ones(240)]
)
X[::3] = X[0]
Y = (X[:, 0] * X[:, 1] + X[:, 3] + RNG.normal(size=240) > 1).astype(int)
FOLD_IDS = RNG.integers(2, size=240)


@pytest.fixture(scope="module")
def examples(spark):
    rows = zip(range(len(X)), X.tolist(), Y.tolist(), FOLD_IDS.tolist())
    return create_local_df(
        spark, rows, "row_id bigint, features array<double>, class int, fold int"
    )


def split_impurity(criterion: str, labels: np.ndarray, left_mask: np.ndarray) -> float:
    total = 0.0
    for child_labels in (labels[left_mask], labels[~left_mask]):
        class_probs = np.unique(child_labels, return_counts=True)[1] / len(child_labels)
        impurity_terms = (
            1 - class_probs if criterion == "gini" else -np.log(class_probs)
        )
        total += len(child_labels) * class_probs @ impurity_terms
    return total


def find_leaf(nodes: dict, x: np.ndarray):
    node = nodes[1]
    while node.feature is not None:
        node = nodes[2 * node.node_id + int(x[node.feature] > node.threshold)]
    return node


def reference_bin_edges(values: np.ndarray) -> list[float]:
    distinct, counts = np.unique(values, return_counts=True)
    bins_filled = np.floor(np.append(0, counts.cumsum()) / (len(values) / 254))
    return [
        midpoint if (midpoint := lower / 2 + upper / 2) < upper else lower
        for i, (lower, upper) in enumerate(pairwise(distinct))
        if len(distinct) <= 256
        or i in (0, len(distinct) - 2)
        or bins_filled[i + 1] > bins_filled[i]
    ]


def test_random_splitter_stops_early_only_on_constant_features_or_pure_nodes(examples):
    params = {
        "max_depth": 6,
        "min_samples_leaf": 1,
        "min_samples_split": 2,
        "max_features": 1,
    }
    model = fit_decision_tree(examples, splitter="random", **params)
    nodes = {node.node_id: node for node in model.nodes.collect()}
    leaf_ids = np.array([find_leaf(nodes, x).node_id for x in X])
    for leaf_id in set(leaf_ids[leaf_ids < 2**6]):
        assert not np.ptp(X[leaf_ids == leaf_id], axis=0).any() or not np.ptp(
            Y[leaf_ids == leaf_id]
        )


def test_rare_minimum_value_can_be_split_off(spark):
    df = spark.range(20_000).selectExpr(
        "id AS row_id", "array(double(id)) AS features", "int(id = 0) AS class"
    )
    model = fit_decision_tree(df, max_depth=1, min_samples_leaf=1)
    assert_same_rows(
        model.nodes.select("n_rows", "n_landed"), [(20_000, 1), (1, 1), (19_999, 0)]
    )


def test_tree_structure_is_invariant_to_feature_scaling(examples):
    rounded_features = F.transform("features", lambda value: F.rint(value * 10))
    raw_df = examples.withColumn("features", rounded_features)
    for splitter in ("best", "random"):
        raw_nodes, scaled_nodes = (
            fit_decision_tree(df, splitter=splitter).nodes.drop("threshold")
            for df in (raw_df, standardize(raw_df, "abcdef"))
        )
        assert_same_rows(raw_nodes, scaled_nodes)


def test_tree_without_splits_predicts_majority_class(examples):
    predictions = fit_decision_tree(examples, max_depth=0).transform(examples)
    assert {row.prediction for row in predictions.collect()} == {int(Y.mean() > 0.5)}
