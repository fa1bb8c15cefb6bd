"""Deterministic, exact-size data splits that are independent of row order and partitioning."""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.operators.ordering import renumber

TEST_FRACTION = 0.2
SEED = 2
FOLDS = 10

_DIGITS_PER_PASS = 3
_ROWS_TO_FETCH = 10_000


def train_test_split(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column that marks each row as 'train' or 'test'.

    The test set is the ceil(test_fraction * n) rows with the lowest MD5 of '<seed>:<row_id>'. The
    cutoff is found from aggregated counts, so the rows are neither sorted nor shuffled.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_id").cast("string")))
    keys = examples.select(digest.alias("digest"), "row_id")
    # Use an exact decimal fraction to avoid rounding errors: 0.2 of 90 rows must be exactly 18.
    cutoff_digest, cutoff_id = _find_quantile_key(keys, Fraction(str(test_fraction)))
    is_test = (digest < cutoff_digest) | (
        (digest == cutoff_digest) & (F.col("row_id") <= cutoff_id)
    )
    return examples.withColumn("split", F.when(is_test, "test").otherwise("train"))


def part(examples: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split ('train' or 'test'), without the ``split`` column."""
    return examples.filter(F.col("split") == split).drop("split")


def assign_stratified_folds(examples: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Add a ``fold`` column for unshuffled, stratified cross-validation.

    Per-class fold sizes come from a round-robin allocation, with classes ordered by first
    appearance. Each class's rows then fill the folds in ``row_id`` order.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    numbered = renumber(examples, ["class", "row_id"], "_number")
    class_stats = numbered.groupBy("class").agg(
        F.min("row_id"), F.min("_number"), F.count("*")
    )
    fold, n_assigned = F.lit(None).cast("int"), 0
    for label, _, first_number, class_size in sorted(
        class_stats.collect(), key=lambda row: row[1]
    ):
        fold_sizes = [
            len(range((index - n_assigned) % n_folds, class_size, n_folds))
            for index in range(n_folds)
        ]
        fold_boundaries = list(accumulate(fold_sizes, initial=first_number))[1:-1]
        fold_index = sum(
            (F.col("_number") >= start).cast("int") for start in fold_boundaries
        )
        fold = F.when(F.col("class").eqNullSafe(label), fold_index).otherwise(fold)
        n_assigned += class_size
    return numbered.withColumn("fold", fold).drop("_number")


def _find_quantile_key(keys: DataFrame, quantile: Fraction) -> tuple:
    """Find the key at ascending rank ceil(quantile * n) by iteratively narrowing a digest prefix."""
    prefix, rank, n_rows = "", None, math.inf
    while n_rows > _ROWS_TO_FETCH and len(prefix) < 32:
        candidates = keys.filter(F.col("digest").startswith(prefix))
        next_prefix = F.substring("digest", 1, len(prefix) + _DIGITS_PER_PASS)
        counts = sorted(candidates.groupBy(next_prefix).count().collect())
        if not counts:
            return None, None
        rank = rank or math.ceil(quantile * sum(count for _, count in counts))
        for prefix, n_rows in counts:
            if rank <= n_rows:
                break
            rank -= n_rows
    return tuple(
        sorted(keys.filter(F.col("digest").startswith(prefix)).collect())[rank - 1]
    )
