"""Nearest-neighbour search and k-NN classification of test launches against the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.ml.knn import to_knn_points, knn_classify
from downrange.ml.metrics import accuracy
from downrange.operators.neighbors import ROWS_PER_CELL, nearest_neighbors
from downrange.plans.models.preparation import FEATURES, load_examples, prepare_dataset


def knn_predictions(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """Classify each test row with exact k-NN, using Manhattan and Euclidean distance."""
    data = prepare_dataset(load_examples(spark, input_dir))
    predictions = knn_classify(data.train, data.test, k, ps=(1, 2))
    return predictions.select("p", "row_id", "neighbor_ids", "prediction", "class")


def accuracy_by_block(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """Compute Euclidean k-NN test accuracy and error counts per block (core design version)."""
    block = F.col("features")[FEATURES.index("block")].cast("int")
    data = prepare_dataset(load_examples(spark, input_dir).withColumn("block", block))
    return accuracy(knn_classify(data.train, data.test, k), by=["block"]).select(
        "block",
        "n_rows",
        F.col("fp").alias("n_false_positive"),
        F.col("fn").alias("n_false_negative"),
        "accuracy",
    )


def approx_nearest_neighbors(
    spark: SparkSession,
    input_dir: str,
    k: int = 10,
    slack: float = 1.5,
    cell_rows: int = ROWS_PER_CELL,
) -> DataFrame:
    """Find each test row's approximate nearest neighbours in the training set.

    The search prunes cells that could improve the result only slightly. Every reported distance is
    exact, and at most ``slack`` times the distance to the true k-th neighbour. In practice nearly
    all results are true nearest neighbours. Each cell holds about ``cell_rows`` training rows.
    """
    data = prepare_dataset(load_examples(spark, input_dir))
    test, train = (
        to_knn_points(df.select("row_id", "features")) for df in (data.test, data.train)
    )
    return nearest_neighbors(test, train, k, slack=slack, cell_rows=cell_rows).select(
        F.col("id").alias("row_id"),
        "rank",
        F.col("neighbor.id").alias("neighbor_id"),
        "distance",
    )
