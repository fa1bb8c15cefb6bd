"""Fit each classifier type with fixed hyperparameters, and inspect the fitted models.

Every job trains on the ``training_rows`` columns listed in ``features``.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.ml.families import LOGISTIC_GRID, SVM_GRID
from downrange.ml.kernels import NUM_LANDMARKS, Basis
from downrange.ml.linear import fit_linear
from downrange.ml.margin import FitSpec, MarginModel
from downrange.ml.splits import SEED
from downrange.ml.svm_batch import fit_svms
from downrange.ml.training_set import TrainingSet
from downrange.ml.tree_levels import TreeSettings
from downrange.ml.trees import TreeModel, grow_trees
from downrange.plans.models.preparation import (
    FEATURES,
    PreparedDataset,
    load_prepared_dataset,
)
from downrange.runtime import create_local_df, resolve_output_dir, run_concurrently
from downrange.sources.outputs import write_report

CRITERIA = ("gini", "entropy")

_IMPORTANCE_SCHEMA = (
    "feature string, n_train bigint, n_test bigint, loss_all double, loss_without double,"
    " importance double"
)


def logistic_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit logistic regression at three regularization strengths, and return the weights.

    The weights apply to standardized features. Saves the models under ``models`` and writes a
    ``convergence`` report. The job fails if any fit does not converge.
    """
    fit_specs = [FitSpec("log", c) for c in LOGISTIC_GRID["c"]]
    return _fit_linear_weights(
        load_prepared_dataset(spark, input_dir, features), output_dir, fit_specs
    )


def linear_svm_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit linear SVMs at five regularization strengths, and return the weights.

    The weights apply to standardized features. Saves the models under ``models`` and writes a
    ``convergence`` report. The job fails if any fit does not converge.
    """
    fit_specs = [FitSpec("hinge", c) for c in SVM_GRID["c"]]
    return _fit_linear_weights(
        load_prepared_dataset(spark, input_dir, features), output_dir, fit_specs
    )


def kernel_svm_predictions(
    spark: SparkSession,
    input_dir: str,
    c: float = 1.0,
    gamma: float = 10**-1.5,
    landmarks: int = NUM_LANDMARKS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score the test set with RBF, cubic polynomial and sigmoid kernel SVMs."""
    data = load_prepared_dataset(spark, input_dir, features)
    with TrainingSet(data.train) as training_set:
        landmark_points = training_set.sample(landmarks, SEED)
        bases = [
            Basis(kernel, gamma, landmark_points)
            for kernel in ("rbf", "poly", "sigmoid")
        ]
        models = fit_svms(training_set, [FitSpec("hinge", c, basis) for basis in bases])
    prediction_dfs = (
        model.transform(data.test).select(
            F.lit(model.basis.kernel).alias("kernel"), "*"
        )
        for model in models
    )
    return reduce(DataFrame.union, prediction_dfs).drop("features")


def decision_tree_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit and save a best-split tree per criterion on unscaled features, and return their nodes."""
    data = load_prepared_dataset(spark, input_dir, features, scale=False)
    return _fit_tree_nodes(data, output_dir, "best", seed)


def random_split_tree_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit and save a tree with random split thresholds per criterion, and return their nodes."""
    data = load_prepared_dataset(spark, input_dir, features, scale=False)
    return _fit_tree_nodes(data, output_dir, "random", seed)


def landing_feature_importance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute drop-column feature importance as the increase in the logistic model's test loss.

    Writes a ``convergence`` report. The job fails if any fit does not converge.
    """
    data = load_prepared_dataset(spark, input_dir, features)
    with TrainingSet(data.train) as training_set:
        omitted_indices = [None, *range(len(features))]
        models = fit_linear(
            training_set,
            [FitSpec("log", 1.0, omitted=index) for index in omitted_indices],
        )
    converged = dict.fromkeys(
        ["all features", *(f"without {name}" for name in features)], True
    )
    write_report(
        spark, f"{resolve_output_dir(spark, output_dir)}/convergence", converged
    )

    n_test, baseline_loss, *ablation_losses = data.test.agg(
        F.count("*"), *map(_mean_log_loss, models)
    ).first()
    rows = [
        (name, training_set.n_rows, n_test, baseline_loss, loss, loss - baseline_loss)
        for name, loss in zip(features, ablation_losses)
    ]
    return create_local_df(spark, rows, _IMPORTANCE_SCHEMA)


def _mean_log_loss(model: MarginModel) -> Column:
    margin = model.score(F.col("features")) * (2 * F.col("class") - 1)
    return F.avg(F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))))


def _fit_linear_weights(
    data: PreparedDataset, output_dir: str | None, fit_specs: list[FitSpec]
) -> DataFrame:
    spark = data.train.sparkSession
    with TrainingSet(data.train) as training_set:
        models = fit_linear(training_set, fit_specs)

    output_root = resolve_output_dir(spark, output_dir)
    rows, converged = [], {}
    for candidate_id, (spec, model) in enumerate(zip(fit_specs, models)):
        data.save(model, f"{output_root}/models/candidate_{candidate_id}")
        converged[f"candidate_{candidate_id}"] = True
        terms = [
            *zip(data.features, model.weights.tolist()),
            ("intercept", model.intercept),
        ]
        rows += [(candidate_id, term, spec.c, weight) for term, weight in terms]
    write_report(spark, f"{output_root}/convergence", converged)
    return create_local_df(
        spark, rows, "candidate_id int, term string, c double, weight double"
    )


def _fit_tree_nodes(
    data: PreparedDataset, output_dir: str | None, splitter: str, seed: int
) -> DataFrame:
    spark = data.train.sparkSession
    with TrainingSet(data.train) as training_set:
        settings = [
            TreeSettings(criterion, splitter, seed=seed) for criterion in CRITERIA
        ]
        trees = grow_trees(training_set, settings)
    models = {
        criterion: TreeModel.of(trees, tree_id)
        for tree_id, criterion in enumerate(CRITERIA)
    }

    models_dir = f"{resolve_output_dir(spark, output_dir)}/models"
    run_concurrently(
        spark,
        [partial(data.save, models[name], f"{models_dir}/{name}") for name in CRITERIA],
    )
    node_dfs = (
        models[name].nodes.select(F.lit(name).alias("criterion"), "*")
        for name in CRITERIA
    )
    feature_name = F.get(F.lit(list(data.features)), F.col("feature").cast("int"))
    return reduce(DataFrame.union, node_dfs).withColumn("feature", feature_name)
