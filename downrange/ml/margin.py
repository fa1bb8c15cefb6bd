"""Models that score a row by a weighted sum: logistic regression and support vector machines.

Each minimises half the squared weight norm plus C times the total training loss, with an
unpenalised intercept. Training is implemented in ``linear`` and ``svm_batch``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.arrays import to_matrix
from downrange.ml.kernels import Basis
from downrange.ml.training_set import NO_HOLDOUT_FOLD, ExampleBlock, TrainingSet

LINEAR_BASIS = Basis()

# Safety limit on solver iterations; a healthy fit converges in far fewer.
MAX_STEPS = 10_000


class ConvergenceError(RuntimeError):
    """Raised when a fit fails to converge. Unconverged models are never returned or saved."""


@dataclass(frozen=True)
class FitSpec:
    """Training settings for one model, excluding fold ``held_out`` and feature index ``omitted``."""

    loss: str
    c: float
    basis: Basis = LINEAR_BASIS
    held_out: int = NO_HOLDOUT_FOLD
    omitted: int | None = None

    def __post_init__(self):
        if self.c <= 0 or self.loss not in ("log", "hinge"):
            raise ValueError("c must be positive, and the loss 'log' or 'hinge'")


@dataclass(frozen=True, eq=False)
class MarginModel:
    """Predicts class 1 when the intercept plus the weighted sum of basis values is positive."""

    loss: str
    basis: Basis
    weights: np.ndarray
    intercept: float

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add ``score``, ``prediction`` and, for a logistic model, ``probability``."""
        score = F.col("score")
        output_columns = {"prediction": (score > 0).cast("int")}
        if self.loss == "log":
            output_columns["probability"] = 1 / (1 + F.exp(-score))
        return examples.withColumn("score", self.score(F.col("features"))).withColumns(
            output_columns
        )

    def score(self, features: Column) -> Column:
        """Return the decision function value for a feature vector."""
        if self.basis.kernel == "linear":
            terms = (
                features[index] * weight
                for index, weight in enumerate(self.weights.tolist())
            )
            return sum(terms, F.lit(self.intercept))
        basis = self.basis
        weights = self.weights
        intercept = self.intercept

        @F.arrow_udf("double")
        def kernel_score(rows: pa.Array) -> pa.Array:
            return pa.array(basis.expand(to_matrix(rows)) @ weights + intercept)

        return kernel_score(features)

    def to_saved(self) -> tuple[dict, None]:
        """Serialize the model to a JSON-compatible parameter dict."""
        basis = self.basis
        landmarks = None if basis.landmarks is None else basis.landmarks.tolist()
        basis_params = {
            "kernel": basis.kernel,
            "gamma": basis.gamma,
            "landmarks": landmarks,
        }
        return {
            **vars(self),
            "basis": basis_params,
            "weights": self.weights.tolist(),
        }, None

    @classmethod
    def from_saved(cls, params: dict, rows: None) -> MarginModel:
        """Deserialize a model from the output of ``to_saved``."""
        kernel, gamma, landmarks = map(
            params["basis"].get, ("kernel", "gamma", "landmarks")
        )
        basis = Basis(kernel, gamma, landmarks and np.array(landmarks))
        return cls(
            params["loss"], basis, np.array(params["weights"]), params["intercept"]
        )


def count_correct_predictions(
    training: TrainingSet, specs: Sequence[FitSpec], models: Sequence[MarginModel]
) -> np.ndarray:
    """Return each model's held-out row count and number of correct predictions on those rows."""
    indices_by_basis_and_fold = defaultdict(list)
    for index, spec in enumerate(specs):
        indices_by_basis_and_fold[spec.basis, spec.held_out].append(index)
    coefficients = [np.append(model.weights, model.intercept) for model in models]

    def evaluate_block(block: ExampleBlock) -> np.ndarray:
        counts = np.zeros((len(coefficients), 2))
        for (basis, fold), indices in indices_by_basis_and_fold.items():
            in_fold = block.fold == fold
            coef_matrix = np.column_stack([coefficients[index] for index in indices])
            predictions = (
                basis.expand(block.x[in_fold]) @ coef_matrix[:-1] + coef_matrix[-1] > 0
            )
            counts[indices, 0] = in_fold.sum()
            counts[indices, 1] = (predictions == block.y[in_fold, None]).sum(axis=0)
        return counts

    return training.total(evaluate_block).reshape(-1, 2).astype(np.int64)
