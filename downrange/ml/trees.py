"""Classification trees, trained in groups with one pass over the data per level.

MLlib supports neither random thresholds nor a minimum split size, and trains one tree per run. Here
each task counts its rows in the open nodes of all trees, the counts are shuffled by node, and each
node's split is chosen on the reduce side (see ``tree_passes``). Only counts are shuffled, not rows.

Trees in a hyperparameter search are similar, so they share computation until their splits diverge.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.arrays import to_arrays, to_batch, to_matrix
from downrange.ml.quantiles import bin_edges
from downrange.ml.training_set import TrainingSet
from downrange.ml.tree_levels import KINDS, Forest, Level, Splits, TreeSettings, draw
from downrange.ml.tree_passes import TreePasses
from downrange.runtime import checkpoint

# Each level's splits are sent to every task, and a task stores up to four bytes per row and tree.
# Trees that together could exceed either of these limits are trained in separate groups.
_SHARED_NODES, _TREES_TOGETHER = 1 << 23, 128

# Completed nodes are checkpointed once this many have been buffered.
_MAX_NODES_PER_BATCH = 1 << 20
_NODES_PER_ROW = 1 << 16


@dataclass(frozen=True)
class TreeModel:
    """A tree as a DataFrame of nodes. Leaves have a null ``feature`` (an index) and ``threshold``."""

    nodes: DataFrame

    @classmethod
    def of(cls, forest_nodes: DataFrame, tree_index: int) -> TreeModel:
        """Extract one tree from the output of ``grow_trees``."""
        prediction = (
            (2 * F.col("n_landed") > F.col("n_rows")).cast("int").alias("prediction")
        )
        columns = ["node_id", "feature", "threshold", "n_rows", "n_landed", prediction]
        return cls(forest_nodes.filter(F.col("tree") == tree_index).select(columns))

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add ``prediction``. The nodes are broadcast, since ``MAX_DEPTH`` bounds their number."""
        nodes = (
            self.nodes.fillna({"feature": -1, "threshold": 0.0})
            .toArrow()
            .sort_by("node_id")
        )
        columns = ["node_id", "feature", "threshold", "prediction"]
        broadcast_nodes = examples.sparkSession.sparkContext.broadcast(
            to_arrays(nodes, columns)
        )

        @F.arrow_udf("int")
        def tree_prediction(features: pa.Array) -> pa.Array:
            node_id, feature, threshold, prediction = broadcast_nodes.value
            x = to_matrix(features)
            node_index = np.zeros(len(features), np.int64)
            while (rows := np.flatnonzero(feature[node_index] >= 0)).size:
                goes_right = (
                    x[rows, feature[node_index[rows]]] > threshold[node_index[rows]]
                )
                node_index[rows] = np.searchsorted(
                    node_id, 2 * node_id[node_index[rows]] + goes_right
                )
            return pa.array(prediction[node_index])

        return examples.withColumn("prediction", tree_prediction("features"))

    def to_saved(self) -> tuple[dict, DataFrame]:
        """Serialize the model to an empty parameter dict and a DataFrame of nodes."""
        return {}, self.nodes

    @classmethod
    def from_saved(cls, params: dict, rows: DataFrame) -> TreeModel:
        """Deserialize a model from the output of ``to_saved``."""
        return cls(rows)


def fit_decision_tree(examples: DataFrame, **settings) -> TreeModel:
    """Train a single tree with the given ``TreeSettings``."""
    with TrainingSet(examples) as training:
        return TreeModel.of(grow_trees(training, [TreeSettings(**settings)]), 0)


def grow_trees(training: TrainingSet, trees: Sequence[TreeSettings]) -> DataFrame:
    """Train all ``trees`` and return one row per node.

    Returns:
        tree (the index in ``trees``), node_id, feature, threshold, n_rows, n_landed, n_held_out,
        n_correct and, for internal nodes, correct_gain: the split's gain in correct held-out rows.
    """
    max_splits = min(
        2 ** max(settings.max_depth for settings in trees), training.n_rows
    )
    max_group_size = min(max(1, _SHARED_NODES // max_splits), _TREES_TOGETHER)
    indices_by_strategy = defaultdict(list)
    node_dfs = []
    # Group trees with the same seed and training rows, since they share the most computation.
    for index in sorted(
        range(len(trees)), key=lambda i: (trees[i].seed, trees[i].held_out)
    ):
        indices_by_strategy[trees[index].splitter, trees[index].max_features].append(
            index
        )
    for indices in indices_by_strategy.values():
        for group in np.array_split(indices, math.ceil(len(indices) / max_group_size)):
            forest = Forest.of([trees[index] for index in group], training.width)
            batches = _rebatch_nodes(_grow_forest(training, forest, group))
            node_dfs += [_materialize_nodes(training.spark, nodes) for nodes in batches]
    return reduce(DataFrame.union, node_dfs)


def _grow_forest(
    training: TrainingSet, forest: Forest, tree_indices: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a forest's nodes level by level, identifying its trees by ``tree_indices``."""
    fold, label, n_rows, low, high = training.folds()
    edges = None if forest.is_random else training.once(bin_edges)
    root_counts = [
        np.bincount(label + 2 * (fold == held_out), n_rows, KINDS)
        for held_out in forest.held_out
    ]
    root_slots = np.unique(forest.seed, return_inverse=True)[1]
    level = Level(
        np.arange(len(root_slots)),
        np.ones_like(tree_indices),
        np.array(root_counts, np.int64),
        root_slots,
    )
    ranges = (low.min(axis=0)[None], high.max(axis=0)[None])
    splits = None

    with TreePasses(training, forest, edges) as passes:
        while (nodes := level.open_nodes(forest)).size:
            draws = draw(forest, level, nodes, *ranges)
            route = splits and splits.route(level.slot[nodes[draws.bounds[:-1]]])
            splits = passes.split_level(route, draws)
            internal_nodes = nodes[splits.node]
            yield _level_to_batch(
                level._replace(tree=tree_indices[level.tree]),
                internal_nodes,
                splits,
                edges,
            )
            level = level.children(internal_nodes, splits)
            if forest.is_random:
                ranges = splits.low, splits.high
    yield _level_to_batch(
        level._replace(tree=tree_indices[level.tree]), Splits().node, Splits(), edges
    )


def _rebatch_nodes(levels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup nodes into batches of at most ``_MAX_NODES_PER_BATCH``."""
    buffer = []
    for level in levels:
        nodes = pa.concat_batches([*buffer, level])
        while len(nodes) > _MAX_NODES_PER_BATCH:
            yield nodes[:_MAX_NODES_PER_BATCH]
            nodes = nodes[_MAX_NODES_PER_BATCH:]
        buffer = [nodes]
    yield from buffer


def _materialize_nodes(spark: SparkSession, nodes: pa.RecordBatch) -> DataFrame:
    """Checkpoint nodes, passing them to Spark as a few rows of arrays to keep the plan small."""
    offsets = [*range(0, len(nodes), _NODES_PER_ROW), len(nodes)]
    arrays = {
        name: pa.ListArray.from_arrays(offsets, nodes[name])
        for name in nodes.column_names
    }
    packed_df = spark.createDataFrame(pa.table(arrays))
    return checkpoint(packed_df.select(F.inline(F.arrays_zip(*arrays))))


def _level_to_batch(
    level: Level, internal_nodes: np.ndarray, splits: Splits, edges: np.ndarray | None
) -> pa.RecordBatch:
    thresholds = splits.threshold
    n_correct = level.correct()
    if edges is not None:
        thresholds = edges[splits.feature, thresholds.astype(int)]

    def pad_leaves_with_nulls(values: np.ndarray) -> np.ndarray:
        padded = np.ma.masked_all(len(level.node_id), values.dtype)
        padded[internal_nodes] = values
        return padded

    gain = (
        level.children(internal_nodes, splits).correct().reshape(-1, 2).sum(axis=1)
        - n_correct[internal_nodes]
    )
    return to_batch(
        {
            "tree": level.tree,
            "node_id": level.node_id,
            "feature": pad_leaves_with_nulls(splits.feature.repeat(splits.n_nodes)),
            "threshold": pad_leaves_with_nulls(thresholds.repeat(splits.n_nodes)),
            "n_rows": level.tally[:, :2].sum(axis=1),
            "n_landed": level.tally[:, 1],
            "n_held_out": level.tally[:, 2:].sum(axis=1),
            "n_correct": n_correct,
            "correct_gain": pad_leaves_with_nulls(gain),
        }
    )
