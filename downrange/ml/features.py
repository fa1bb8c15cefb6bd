"""Assemble, profile and scale feature vectors."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.functions.numbers import finite_or_null
from downrange.functions.text import column


def assemble_features(
    df: DataFrame, id_col: str, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Assemble numeric and boolean columns (true is 1) into examples.

    Missing values and invalid labels are preserved.
    """
    features = F.array([column(name).cast("double") for name in feature_cols])
    return df.select(
        column(id_col).alias("row_id"),
        features.alias("features"),
        column(label_col).alias("class"),
    )


def has_all_features() -> Column:
    """Return whether every feature is non-null and finite."""
    # Unlike forall, these functions support codegen. NaN sorts above all other values, and
    # array_contains returns null when it finds no match in an array that contains a null.
    in_range = (F.array_max("features") < math.inf) & ~F.array_contains(
        "features", -math.inf
    )
    return in_range.eqNullSafe(True)


def is_valid_example() -> Column:
    """Return whether an example is usable for training: class 0 or 1 and all features finite."""
    return F.col("class").isin(0, 1) & has_all_features()


def compute_feature_statistics(examples: DataFrame) -> DataFrame:
    """Summarise the finite values per feature ``index``, using the population ``std``."""
    value = finite_or_null(F.col("value"))
    # Comparing min and max detects constant features exactly, despite rounding error in the sums.
    is_constant = F.min(value) == F.max(value)
    return (
        examples.select(F.posexplode("features").alias("index", "value"))
        .groupBy("index")
        .agg(
            F.count(value).alias("n_present"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.stddev_pop(value)).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


@dataclass(frozen=True)
class Scaler:
    """Each feature's name, mean and population standard deviation.

    Both statistics are None for a feature with no finite values.
    """

    features: list[str]
    means: list[float | None]
    deviations: list[float | None]

    @classmethod
    def fit(cls, examples: DataFrame, feature_names: Sequence[str]) -> Scaler:
        """Compute the means and standard deviations in one pass over ``examples``."""
        means = [None] * len(feature_names)
        stddevs = [None] * len(feature_names)
        for row in compute_feature_statistics(examples).collect():
            means[row["index"]], stddevs[row["index"]] = row.mean, row.std
        return cls(list(feature_names), means, stddevs)

    def transform(self, examples: DataFrame) -> DataFrame:
        """Replace the features with z-scores. Zero-variance features are only centred."""
        values = F.col("features")
        z_scores = [
            (values[index] - mean) / (stddev or 1.0)
            for index, (mean, stddev) in enumerate(zip(self.means, self.deviations))
        ]
        return examples.withColumn("features", F.array(z_scores))


def impute_with_means(examples: DataFrame, means: Sequence[float | None]) -> DataFrame:
    """Replace each null or non-finite feature with its mean, counting them in ``n_filled``."""
    finite_values = [
        finite_or_null(F.col("features")[index]) for index in range(len(means))
    ]
    imputed = [
        F.coalesce(value, F.lit(mean)) for value, mean in zip(finite_values, means)
    ]
    imputed_flags = [
        value.isNull().cast("int")
        for value, mean in zip(finite_values, means)
        if mean is not None
    ]
    return examples.withColumns(
        {"features": F.array(imputed), "n_filled": sum(imputed_flags, F.lit(0))}
    )


def standardize(
    examples: DataFrame, feature_names: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Z-score ``examples``. Pass the training set as ``fit_on`` to avoid test data leakage."""
    return Scaler.fit(examples if fit_on is None else fit_on, feature_names).transform(
        examples
    )
