"""Training examples cached on the executors as NumPy blocks, for iterative algorithms."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from threading import Lock
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.arrays import to_arrays, to_matrix
from downrange.runtime import reduce_worker_gc_overhead

T = TypeVar("T")

# Sentinel fold ids: NO_FOLD marks rows without a fold; holding out NO_HOLDOUT_FOLD trains on all rows.
NO_FOLD = -1
NO_HOLDOUT_FOLD = -2

# Approximate bounds on partition size. Below the minimum, a task isn't worth its startup overhead.
ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 4_000

_SUMS_PER_TASK = 64


class ExampleBlock(NamedTuple):
    """A block of examples as arrays of features, class labels and fold ids."""

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray


class FoldStats(NamedTuple):
    """Row count and per-feature min and max for each (fold, class) pair in the data."""

    fold: np.ndarray
    label: np.ndarray
    n_rows: np.ndarray
    low: np.ndarray
    high: np.ndarray


class TrainingSet:
    """Examples with an optional ``fold`` column, serialized and cached for repeated passes.

    Use it as a context manager to unpersist the cache on exit. Spark recomputes lost blocks.
    """

    def __init__(self, examples: DataFrame, task_rows: int = ROWS_PER_TASK):
        self.spark = examples.sparkSession
        self.examples = examples
        self.n_rows, self.width = examples.agg(
            F.count("*"), F.max(F.size("features"))
        ).first()
        if not self.n_rows:
            raise ValueError("there are no examples to train on")
        n_cores = self.spark.sparkContext.defaultParallelism
        self.n_tasks = max(
            min(n_cores, math.ceil(self.n_rows / _MIN_ROWS_PER_TASK)),
            math.ceil(self.n_rows / task_rows),
        )
        sorted_examples = examples.repartition(
            self.n_tasks, "row_id"
        ).sortWithinPartitions("row_id")
        values = F.concat(
            "features",
            F.array("class", get_fold_column(examples)).cast("array<double>"),
        )
        self._packed = (
            sorted_examples.select(values)
            .mapInArrow(_serialize_blocks, "block binary")
            .persist()
        )
        self._facts, self._locks = {}, {}

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        self._packed.unpersist()

    def once(self, compute_fn: Callable[[TrainingSet], T]) -> T:
        """Return ``compute_fn(self)``, computed on first use and memoized across threads."""
        with self._locks.setdefault(compute_fn, Lock()):
            if compute_fn not in self._facts:
                self._facts[compute_fn] = compute_fn(self)
            return self._facts[compute_fn]

    def folds(self) -> FoldStats:
        """Return summary statistics per fold and class."""
        return self.once(_compute_fold_stats)

    def sample(self, size: int, seed: int) -> np.ndarray:
        """Collect the features of up to ``size`` examples, taking the lowest ``row_id`` hashes."""
        candidates = self.examples.filter(
            _seeded_uniform(seed) < (2 * size + 100) / self.n_rows
        )
        sampled = candidates.orderBy(_seeded_uniform(seed), "row_id").limit(size)
        return to_matrix(sampled.select("features").toArrow()["features"])

    def map(
        self,
        partition_fn: Callable[[Iterator[ExampleBlock]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``partition_fn`` to each partition's blocks, producing rows with ``schema``."""
        width = self.width
        return self._packed.mapInArrow(
            lambda batches: partition_fn(_deserialize_blocks(batches, width)), schema
        )

    def total(self, block_fn: Callable[[ExampleBlock], np.ndarray]) -> np.ndarray:
        """Sum ``block_fn`` over all blocks into a flat array, with tree aggregation for many tasks."""
        return sum(
            np.frombuffer(row.total) for row in self._subtotals(block_fn).collect()
        )

    def from_total(
        self,
        block_fn: Callable[[ExampleBlock], np.ndarray],
        finalize_fn: Callable[[np.ndarray], T],
    ) -> T:
        """Apply ``finalize_fn`` to the ``total`` on an executor. Its result must be picklable."""

        def finalize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "derived": [
                        pickle.dumps(finalize_fn(sum(_deserialize_arrays(batches))))
                    ]
                }
            )

        # Sum the subtotals in a fixed order so that floating-point results are reproducible.
        sorted_subtotals = (
            self._subtotals(block_fn).repartition(1).sortWithinPartitions("total")
        )
        (row,) = sorted_subtotals.mapInArrow(
            finalize_partition, "derived binary"
        ).collect()
        return pickle.loads(row.derived)

    def _subtotals(self, block_fn: Callable[[ExampleBlock], np.ndarray]) -> DataFrame:
        subtotals = self.map(
            lambda blocks: _sum_arrays(map(block_fn, blocks)), "total binary"
        )
        n_partitions = self.n_tasks
        while n_partitions > _SUMS_PER_TASK:
            n_partitions = math.ceil(n_partitions / _SUMS_PER_TASK)
            repartitioned = subtotals.repartition(n_partitions)
            subtotals = repartitioned.mapInArrow(
                lambda batches: _sum_arrays(_deserialize_arrays(batches)),
                "total binary",
            )
        return subtotals


def get_fold_column(examples: DataFrame) -> Column:
    """Return the ``fold`` column, or a ``NO_FOLD`` literal if the column is missing."""
    return F.col("fold") if "fold" in examples.columns else F.lit(NO_FOLD).alias("fold")


def _compute_fold_stats(training: TrainingSet) -> FoldStats:
    def aggregate_features(agg_name: str) -> Column:
        agg_exprs = (
            f"{agg_name}(features[{index}])" for index in range(training.width)
        )
        return F.expr(f"array({', '.join(agg_exprs)})").alias(agg_name)

    rows = training.examples.select(
        get_fold_column(training.examples), "class", "features"
    )
    stats = rows.groupBy("fold", "class").agg(
        F.count("*"), *map(aggregate_features, ("min", "max"))
    )
    return FoldStats(*to_arrays(stats.toArrow(), stats.columns))


def _seeded_uniform(seed: int) -> Column:
    """Hash ``seed`` and ``row_id`` to a deterministic uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_id"), 11) / float(2**53)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"block": [to_matrix(batch[0]).tobytes()]})


def _deserialize_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_py()) for batch in batches for value in batch[0])


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[ExampleBlock]:
    reduce_worker_gc_overhead()
    for values in _deserialize_arrays(batches):
        matrix = values.reshape(-1, width + 2)
        yield ExampleBlock(matrix[:, :width], *matrix[:, width:].T.astype(np.int64))


def _sum_arrays(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(arrays, None)
    if first is not None:
        yield pa.record_batch(
            {"total": [sum(arrays, start=first).astype(np.float64).tobytes()]}
        )
