"""Exact k-nearest-neighbors classification by majority vote."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.operators.neighbors import neighbors_by_distance


def to_knn_points(examples: DataFrame) -> DataFrame:
    """Rename the example columns to match the nearest-neighbor search's input schema."""
    return examples.withColumnsRenamed({"row_id": "id", "features": "point"})


def knn_classify(
    train: DataFrame, queries: DataFrame, k: int = 5, ps: Sequence[int] = (2,)
) -> DataFrame:
    """Replace each query's features with ``neighbor_ids`` (nearest first) and a ``prediction``.

    Returns one row per query and distance metric ``p`` in ``ps``: 1 for Manhattan and 2 for
    Euclidean. The prediction is 0 if the vote is tied or there are no training rows.
    """
    train_points = to_knn_points(train.select("row_id", "features", "class"))
    if train_points.isEmpty():
        unmatched = queries.drop("features").withColumn("p", F.explode(F.lit(list(ps))))
        empty_ids = F.slice(F.array("row_id"), 1, 0)
        return unmatched.withColumns(
            {"neighbor_ids": empty_ids, "prediction": F.lit(0)}
        )
    pairs = _find_neighbor_pairs(
        to_knn_points(queries), train_points, k, ps
    ).withColumnRenamed("id", "row_id")
    sorted_neighbors = F.sort_array(F.collect_list(F.struct("rank", "neighbor.id")))
    return pairs.groupBy(*queries.drop("features").columns, "p").agg(
        sorted_neighbors["id"].alias("neighbor_ids"),
        _majority_vote(k).alias("prediction"),
    )


def knn_cross_validate(
    examples: DataFrame, ks: Sequence[int], ps: Sequence[int]
) -> DataFrame:
    """Return cross-validated ``n_rows`` and ``n_correct`` per ``k``, ``p`` and ``fold``.

    Neighbors come only from other folds. One search with the largest k covers every k and fold.
    """
    points = to_knn_points(examples.select("row_id", "features", "class", "fold"))
    pairs = _find_neighbor_pairs(points, points, max(ks), ps, different="fold")
    votes = F.array(
        [
            F.struct(F.lit(k).alias("k"), _majority_vote(k).alias("prediction"))
            for k in ks
        ]
    )
    predictions = pairs.groupBy("id", "class", "fold", "p").agg(votes.alias("votes"))
    return (
        predictions.select("class", "fold", "p", F.inline("votes"))
        .groupBy("k", "p", "fold")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("prediction") == F.col("class")).alias("n_correct"),
        )
    )


@dataclass(frozen=True)
class NeighborModel:
    """A k-NN model: the training rows, the neighbor count ``k`` and the distance metric ``p``."""

    train: DataFrame
    k: int
    p: int

    def transform(self, examples: DataFrame) -> DataFrame:
        """Replace the features with ``neighbor_ids`` and ``prediction``."""
        return knn_classify(self.train, examples, self.k, [self.p]).drop("p")

    def to_saved(self) -> tuple[dict, DataFrame]:
        """Serialize the model to a parameter dict and a DataFrame of training rows."""
        return {"k": self.k, "p": self.p}, self.train.select(
            "row_id", "features", "class"
        )

    @classmethod
    def from_saved(cls, params: dict, rows: DataFrame) -> NeighborModel:
        """Deserialize a model from the output of ``to_saved``."""
        return cls(rows, **params)


def _find_neighbor_pairs(
    queries: DataFrame, train_points: DataFrame, k: int, ps: Sequence[int], **options
) -> DataFrame:
    return neighbors_by_distance(
        queries, train_points, k, ps, **options
    ).withColumnRenamed("_p", "p")


def _majority_vote(k: int) -> Column:
    vote_margin = F.sum(F.when(F.col("rank") <= k, 2 * F.col("neighbor.class") - 1))
    return (vote_margin > 0).cast("int")
