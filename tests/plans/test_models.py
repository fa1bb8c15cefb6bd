from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from downrange.ml.features import Scaler
from downrange.ml.saving import Classifier
from downrange.plans.launches.sql import LAUNCH_TABLE
from downrange.plans.models import fitting, preparation, scoring, similarity, sql
from downrange.plans.models.preparation import FEATURES
from downrange.sources.outputs import get_latest_version_path, read_document
from downrange.sources.tables import SchemaError
from tests.support import exact_models, handmade
from tests.support.compare import assert_matches_sql, assert_same_rows, records, run_sql

REFERENCE_QUERIES = {
    preparation.feature_profile: sql.FEATURE_PROFILE,
    preparation.impute_feature_means: sql.MEAN_FILLED_FEATURES,
    preparation.standardize_features: sql.STANDARDIZED_FEATURES,
    preparation.split_training_rows: sql.TRAIN_TEST_SPLIT,
    preparation.standardize_on_train: sql.STANDARDIZED_ON_TRAIN,
    preparation.training_folds: sql.STRATIFIED_FOLDS,
    similarity.knn_predictions: sql.KNN_PREDICTIONS,
    similarity.accuracy_by_block: sql.ACCURACY_BY_BLOCK,
}


def weights_by_c(weights_df) -> dict[float, np.ndarray]:
    terms_by_c = defaultdict(dict)
    for row in weights_df.collect():
        terms_by_c[row.c][row.term] = row.weight
    return {
        c: np.array([terms[t] for t in (*FEATURES, "intercept")])
        for c, terms in terms_by_c.items()
    }


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_QUERIES[job])


def test_scaler_and_train_test_split_are_saved(spark, tiny_dir, tmp_path):
    usable_rows = exact_models.load(tiny_dir).usable()
    preparation.standardize_features(spark, tiny_dir, str(tmp_path))
    scaler = Scaler(**read_document(spark, f"{tmp_path}/scaler"))
    assert scaler.means == pytest.approx(usable_rows.raw.mean(axis=0))
    assert scaler.deviations == pytest.approx(usable_rows.raw.std(axis=0))

    preparation.split_training_rows(spark, tiny_dir, str(tmp_path))
    for split_name, rows in zip(("train", "test"), usable_rows.split()):
        saved_df = spark.read.parquet(
            f"{get_latest_version_path(spark, f'{tmp_path}/split')}/{split_name}"
        )
        assert sorted(row.row_id for row in saved_df.collect()) == sorted(rows.row_id)


def test_logistic_weights_match_exact_solution(spark, data_dir, tmp_path):
    train, _ = exact_models.load(data_dir).split()
    fitted_weights = weights_by_c(fitting.logistic_fit(spark, data_dir, str(tmp_path)))
    assert list(fitted_weights) == [0.01, 0.1, 1]
    for c, weights in fitted_weights.items():
        assert weights == pytest.approx(
            exact_models.fit_exact_logistic(train, c), abs=5e-4
        )
        assert weights[FEATURES.index("core_count")] == 0
    assert all(read_document(spark, f"{tmp_path}/convergence").values())
    saved_classifier = Classifier.load(spark, f"{tmp_path}/models/candidate_2")
    assert saved_classifier.model.weights.tolist() == fitted_weights[1][:-1].tolist()


def test_linear_svm_objective_is_within_one_percent_of_minimum(spark, data_dir):
    train, _ = exact_models.load(data_dir).split()
    fitted_weights = weights_by_c(fitting.linear_svm_fit(spark, data_dir))
    assert list(fitted_weights) == pytest.approx(np.logspace(-3, 3, 5))
    for c, weights in fitted_weights.items():
        min_objective = exact_models.min_hinge_objective(train, c)
        assert exact_models.hinge_objective(train, weights, c) <= 1.01 * min_objective


def test_kernel_svms_agree_with_exact_solutions(spark, data_dir):
    train, test = exact_models.load(data_dir).split()
    scored_rows = fitting.kernel_svm_predictions(spark, data_dir).collect()
    rows_by_key = {(row.kernel, row.row_id): row for row in scored_rows}
    assert len(rows_by_key) == 3 * len(test.y)
    assert all(row.prediction == (row.score > 0) for row in rows_by_key.values())

    def get_predictions(kernel: str) -> np.ndarray:
        return np.array(
            [rows_by_key[kernel, row_id].prediction for row_id in test.row_id]
        )

    for kernel in ("rbf", "poly"):
        train_kernel, test_kernel = (
            exact_models.kernel(kernel, 10**-1.5, r.x, train.x) for r in (train, test)
        )
        coefficients, intercept = exact_models.fit_exact_svm(train_kernel, train.y, c=1)
        assert (
            np.mean(
                get_predictions(kernel) == (test_kernel @ coefficients + intercept > 0)
            )
            >= 0.95
        )
    assert np.mean(get_predictions("sigmoid") == test.y) >= np.mean(
        test.y == (train.y.mean() > 0.5)
    )


@pytest.mark.parametrize(
    "job", [fitting.decision_tree_fit, fitting.random_split_tree_fit]
)
def test_trees_respect_stopping_criteria_and_report_node_counts(spark, data_dir, job):
    train, _ = exact_models.load(data_dir).split()
    nodes = {
        (node.criterion, node.node_id): node for node in job(spark, data_dir).collect()
    }
    for criterion in fitting.CRITERIA:
        queue, n_correct = [(1, train)], 0
        for node_id, rows in queue:
            node = nodes.pop((criterion, node_id))
            assert (node.n_rows, node.n_landed) == (len(rows.y), rows.y.sum())
            assert node.n_rows >= 4 and node.prediction == (rows.y.mean() > 0.5)
            if node.feature is None:
                assert node.threshold is None
                n_correct += (rows.y == node.prediction).sum()
                continue
            assert (
                node_id < 2**10
                and node.n_rows >= 10
                and 0 < node.n_landed < node.n_rows
            )
            left_mask = rows.raw[:, FEATURES.index(node.feature)] <= node.threshold
            queue += [
                (2 * node_id, rows[left_mask]),
                (2 * node_id + 1, rows[~left_mask]),
            ]
        if len(train.y) >= 1000:
            assert n_correct / len(train.y) >= exact_models.best_stump_accuracy(train)
    assert not nodes


def test_trees_depend_on_seed_but_not_partition_count(
    spark, tiny_dir, setting, tmp_path
):
    baseline_nodes = records(
        fitting.random_split_tree_fit(spark, tiny_dir, str(tmp_path), seed=1)
    )
    with setting("spark.sql.shuffle.partitions", "3"):
        assert_same_rows(
            fitting.random_split_tree_fit(spark, tiny_dir, seed=1), baseline_nodes
        )
    other_seed_df = fitting.random_split_tree_fit(spark, tiny_dir, seed=5)
    assert {node.threshold for node in other_seed_df.collect()} != {
        node["threshold"] for node in baseline_nodes
    }
    saved_model = Classifier.load(spark, f"{tmp_path}/models/gini").model
    assert saved_model.nodes.count() == sum(
        node["criterion"] == "gini" for node in baseline_nodes
    )


def test_approximate_neighbors_have_high_recall(spark, data_dir):
    train, test = exact_models.load(data_dir).split()
    pairs_by_row_id = defaultdict(list)
    neighbors_df = similarity.approx_nearest_neighbors(spark, data_dir, cell_rows=64)
    for pair in neighbors_df.orderBy("rank").collect():
        pairs_by_row_id[pair.row_id].append(pair)
    hits = []
    for row_id, point in zip(test.row_id, test.x):
        distances = dict(zip(train.row_id, np.linalg.norm(train.x - point, axis=1)))
        pairs = pairs_by_row_id[row_id]
        assert [pair.rank for pair in pairs] == list(range(1, 11))
        sort_keys = [(round(pair.distance, 9), pair.neighbor_id) for pair in pairs]
        assert sort_keys == sorted(set(sort_keys))
        assert all(
            pair.distance == pytest.approx(distances[pair.neighbor_id])
            for pair in pairs
        )
        hits += [
            pair.distance <= sorted(distances.values())[9] + 1e-9 for pair in pairs
        ]
    assert np.mean(hits) >= 0.95


def test_knn_keeps_test_row_when_training_set_is_empty(spark, tmp_path):
    usable_row = next(
        row for row in handmade.tables()["training_rows"] if row["class"] == 1
    )
    handmade.write_table(tmp_path, "training_rows", [usable_row])
    expected = [(p, usable_row["row_id"], [], 0, 1) for p in (1, 2)]
    assert_same_rows(similarity.knn_predictions(spark, str(tmp_path)), expected)


def test_supports_custom_feature_columns(spark, tiny_dir, tmp_path):
    rename_map = {"payload_mass": "mass.kg", "legs": "has legs", "flights": "score"}
    table = pq.read_table(
        f"{tiny_dir}/training_rows.parquet", columns=["row_id", "class", *rename_map]
    )
    pq.write_table(table.rename_columns(rename_map), tmp_path / "training_rows.parquet")
    rows = exact_models.records_to_rows(table.to_pylist(), features=rename_map)
    features = list(rename_map.values())

    weights_df = fitting.logistic_fit(spark, str(tmp_path), features=features).filter(
        "c = 1"
    )
    expected = exact_models.fit_exact_logistic(rows.split()[0], c=1)
    weights = {row.term: row.weight for row in weights_df.collect()}
    assert weights == pytest.approx(
        dict(zip([*features, "intercept"], expected)), abs=5e-4
    )

    scored_df = scoring.score_pending_launches(
        spark, str(tmp_path), features=features
    ).filter("scored")
    scaled_rows = rows.scaled_by(rows.usable())
    expected = exact_models.probability(
        scaled_rows, exact_models.fit_exact_logistic(scaled_rows.usable(), c=1)
    )
    actual = {row.row_id: row.probability for row in scored_df.collect()}
    assert (
        actual
        == pytest.approx({i: expected[rows.row_id == i][0] for i in actual}, abs=1e-4)
        != {}
    )
    with pytest.raises(SchemaError, match="program_day"):
        fitting.logistic_fit(spark, str(tmp_path))


def test_feature_importance_matches_drop_column_loss_increase(spark, handmade_dir):
    features = ["block", "legs", "payload_mass", "core_count"]
    training_records = handmade.read_table(handmade_dir, "training_rows")
    train, test = exact_models.records_to_rows(
        training_records, features=features
    ).split()

    def compute_log_loss(dropped_feature: str | None) -> float:
        feature_mask = np.array([name != dropped_feature for name in features])
        weights = exact_models.fit_exact_logistic(
            replace(train, x=train.x * feature_mask), c=1
        )
        return -np.log(abs(1 - test.y - exact_models.probability(test, weights))).mean()

    report = fitting.landing_feature_importance(
        spark, handmade_dir, features=features
    ).collect()
    assert [row.feature for row in report] == features
    for name, *metrics in report:
        losses = compute_log_loss(None), compute_log_loss(name)
        expected = [len(train.y), len(test.y), *losses, losses[1] - losses[0]]
        assert metrics == pytest.approx(expected, abs=1e-4)


def test_confusion_matrix_matches_exact_model(spark, data_dir):
    train, test = exact_models.load(data_dir).split()
    weights = exact_models.fit_exact_logistic(train, c=1)
    matrix = scoring.landing_confusion_matrix(spark, data_dir).collect()
    cells = {(cell["class"], cell.prediction): cell for cell in matrix}
    for label in (0, 1):
        rows = test[test.y == label]
        correct = cells[label, label]
        incorrect = cells[label, 1 - label]
        assert (
            correct.n_class
            == incorrect.n_class
            == correct.n_rows + incorrect.n_rows
            == len(rows.y)
        )
        assert correct.n_rows in exact_models.correct_count_range(rows, weights)


def test_threshold_curve_matches_exact_model_at_each_threshold(spark, data_dir):
    train, test = exact_models.load(data_dir).split()
    probability = exact_models.probability(
        test, exact_models.fit_exact_logistic(train, c=1)
    )
    curve = scoring.landing_threshold_curve(spark, data_dir, n_steps=4).collect()
    assert sorted(point.threshold for point in curve) == [0.25, 0.5, 0.75]
    for point in curve:
        predicted = probability > point.threshold
        landed = test.y == 1
        counts = np.bincount(2 * landed + predicted, minlength=4)
        assert [point.tn, point.fp, point.fn, point.tp] == counts.tolist()
        assert point.precision == pytest.approx(landed[predicted].mean())
        assert point.recall == pytest.approx(predicted[landed].mean())


def test_pending_launches_are_scored_unless_features_are_missing(spark, data_dir):
    rows = exact_models.load(data_dir)
    labeled = rows.usable()
    weights = exact_models.fit_exact_logistic(labeled.scaled_by(labeled), c=1)
    pending = rows[np.isnan(rows.y)]
    complete = pending[np.isfinite(pending.raw).all(axis=1)].scaled_by(labeled)
    expected = dict(zip(complete.row_id, exact_models.probability(complete, weights)))

    scored_rows = scoring.score_pending_launches(spark, data_dir).collect()
    assert sorted(row.row_id for row in scored_rows) == sorted(pending.row_id)
    for row_id, *result in scored_rows:
        p = expected.get(row_id)
        assert result == (
            [True, pytest.approx(p, abs=1e-4), p > 0.5] if p else [False, None, None]
        )


def test_end_to_end_probabilities_match_exact_model(spark, data_dir):
    table = run_sql(
        data_dir, f"SELECT *, outcome LIKE 'True%' AS class FROM ({LAUNCH_TABLE})"
    )
    train, test = exact_models.records_to_rows(
        table, "flight_number", scoring.LAUNCH_FEATURES
    ).split()
    expected = exact_models.probability(
        test, exact_models.fit_exact_logistic(train, c=1)
    )
    predictions = scoring.launches_to_landing_model(spark, data_dir).collect()
    rows_by_flight = {row.flight_number: row for row in predictions}
    assert sorted(rows_by_flight) == sorted(test.row_id)
    assert [rows_by_flight[i].probability for i in test.row_id] == pytest.approx(
        expected, abs=1e-4
    )
    assert [rows_by_flight[i]["class"] for i in test.row_id] == test.y.tolist()


def test_restart_reuses_completed_stages(spark, tiny_dir, tmp_path, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Classifier, "load", raise_interrupted)
        scoring.launches_to_landing_model(spark, tiny_dir, str(tmp_path))

    monkeypatch.setattr(scoring, "clean_launches", raise_interrupted)
    monkeypatch.setattr(scoring, "logistic_regression", raise_interrupted)
    assert scoring.launches_to_landing_model(spark, tiny_dir, str(tmp_path)).count() > 0
