"""Exact single-machine reference implementations of the models, for small datasets."""

import hashlib
from dataclasses import dataclass
from functools import cache

import numpy as np

from downrange.plans.models import sql
from downrange.plans.models.preparation import FEATURES
from tests.support.compare import run_sql
from tests.support.handmade import read_table


@dataclass
class Rows:
    row_id: np.ndarray
    raw: np.ndarray
    y: np.ndarray
    x: np.ndarray | None = None

    def __getitem__(self, index) -> "Rows":
        return Rows(
            *(None if array is None else array[index] for array in vars(self).values())
        )

    def usable(self) -> "Rows":
        return self[np.isin(self.y, (0, 1)) & np.isfinite(self.raw).all(axis=1)]

    def scaled_by(self, reference: "Rows") -> "Rows":
        std = np.where(
            np.ptp(reference.raw, axis=0) > 0, reference.raw.std(axis=0), np.inf
        )
        return Rows(
            self.row_id, self.raw, self.y, (self.raw - reference.raw.mean(axis=0)) / std
        )

    def split(self) -> tuple["Rows", "Rows"]:
        """Standardize all valid rows together, then split them into training and test sets."""
        rows = self.usable().scaled_by(self.usable())
        order = np.argsort(
            [hashlib.md5(f"2:{i}".encode()).hexdigest() for i in rows.row_id]
        )
        n_test = -(-len(order) // 5)
        return rows[order[n_test:]], rows[order[:n_test]]


def records_to_rows(
    records: list[dict], id_column: str = "row_id", features=FEATURES
) -> Rows:
    return Rows(
        np.array([record[id_column] for record in records]),
        np.array(
            [[record[name] for name in features] for record in records], dtype=float
        ),
        np.array([record["class"] for record in records], dtype=float),
    )


@cache
def load(data_dir: str) -> Rows:
    return records_to_rows(read_table(data_dir, "training_rows"))


def get_fold_ids(train: Rows, data_dir: str) -> np.ndarray:
    fold_by_row_id = {
        row["row_id"]: row["fold"] for row in run_sql(data_dir, sql.STRATIFIED_FOLDS)
    }
    return np.array([fold_by_row_id[row_id] for row_id in train.row_id])


def fit_exact_logistic(rows: Rows, c: float) -> np.ndarray:
    """Fit logistic regression with Newton's method and return the weights, intercept last."""
    x = np.column_stack([rows.x, np.ones(len(rows.y))])
    penalty = np.diag([1.0] * rows.x.shape[1] + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = probability(rows, w)
        hessian = penalty + c * (x.T * p * (1 - p)) @ x
        w -= np.linalg.solve(hessian, penalty @ w + c * x.T @ (p - rows.y))
    return w


def probability(rows: Rows, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-rows.x @ w[:-1] - w[-1]))


def correct_count_range(rows: Rows, w: np.ndarray) -> range:
    """Return the range of correct prediction counts, allowing either class for borderline rows."""
    p = probability(rows, w)
    is_borderline = abs(p - 0.5) <= 0.001
    is_correct = (p > 0.5) == rows.y
    return range(
        (is_correct & ~is_borderline).sum(), (is_correct | is_borderline).sum() + 1
    )


def kernel(name: str, gamma: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if name == "rbf":
        return np.exp(
            -gamma * np.array([np.square(b - point).sum(axis=1) for point in a])
        )
    return a @ b.T if name == "linear" else (gamma * a @ b.T) ** 3


def fit_exact_svm(
    gram: np.ndarray, labels: np.ndarray, c: float
) -> tuple[np.ndarray, float]:
    """Solve the SVM dual by an interior-point method; return the dual coefficients and intercept."""
    y, n = 2 * labels - 1, len(labels)
    q = c * gram * np.outer(y, y)
    alpha = np.full(n, 0.5)
    lower = np.ones(n)
    upper = np.ones(n)
    intercept = 0.0
    while (barrier := 0.15 * (lower @ alpha + upper @ (1 - alpha)) / (2 * n)) > 1e-10:
        residual = (
            q @ alpha - 1 + intercept * y - barrier / alpha + barrier / (1 - alpha)
        )
        u, v = np.linalg.solve(
            q + np.diag(lower / alpha + upper / (1 - alpha)), np.c_[-residual, y]
        ).T
        d_intercept = (y @ u + y @ alpha) / (y @ v)
        d_alpha = u - d_intercept * v
        d_lower = (barrier - lower * d_alpha) / alpha - lower
        d_upper = (barrier + upper * d_alpha) / (1 - alpha) - upper
        values = np.r_[alpha, 1 - alpha, lower, upper]
        deltas = np.r_[d_alpha, -d_alpha, d_lower, d_upper]
        step = min(1, 0.99 * (-values[deltas < 0] / deltas[deltas < 0]).min())
        alpha = alpha + step * d_alpha
        lower = lower + step * d_lower
        upper = upper + step * d_upper
        intercept += step * d_intercept
    return c * alpha * y, intercept


def svm_cv_accuracy(
    gram: np.ndarray, labels: np.ndarray, folds: np.ndarray, c: float
) -> float:
    """Return the mean cross-validation accuracy of the exact SVM."""
    # Add diagonal jitter, since duplicate rows would make the system singular for very large c.
    gram = gram + np.diag(1e-11 * gram.diagonal())
    accuracies = []
    for holdout in (folds == fold for fold in np.unique(folds)):
        coefficients, intercept = fit_exact_svm(
            gram[~holdout][:, ~holdout], labels[~holdout], c
        )
        accuracies.append(
            np.mean(
                (gram[holdout][:, ~holdout] @ coefficients + intercept > 0)
                == labels[holdout]
            )
        )
    return np.mean(accuracies)


def hinge_objective(rows: Rows, w: np.ndarray, c: float) -> float:
    margins = (2 * rows.y - 1) * (rows.x @ w[:-1] + w[-1])
    return w[:-1] @ w[:-1] / 2 + c * np.maximum(0, 1 - margins).sum()


def min_hinge_objective(rows: Rows, c: float) -> float:
    coefficients, intercept = fit_exact_svm(rows.x @ rows.x.T, rows.y, c)
    return hinge_objective(rows, np.append(coefficients @ rows.x, intercept), c)


def best_stump_accuracy(rows: Rows) -> float:
    """Return the training accuracy of the best decision stump (a tree with a single split)."""
    max_correct = 0
    for feature_values in rows.raw.T:
        for threshold in np.unique(feature_values):
            leaves = (
                rows.y[feature_values <= threshold],
                rows.y[feature_values > threshold],
            )
            max_correct = max(
                max_correct,
                sum(max(leaf.sum(), len(leaf) - leaf.sum()) for leaf in leaves),
            )
    return max_correct / len(rows.y)
