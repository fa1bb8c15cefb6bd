"""Predict landings from delivered CSV files with arbitrary feature columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.ml.families import LOGISTIC, Grid
from downrange.ml.features import has_all_features
from downrange.ml.saving import Classifier
from downrange.ml.search import grid_search
from downrange.ml.splits import FOLDS, SEED, assign_stratified_folds, train_test_split
from downrange.ml.training_set import TrainingSet
from downrange.operators.deliveries import (
    PairingResult,
    load_deliveries,
    pair_by_position,
)
from downrange.operators.joins import skew_aware_join
from downrange.operators.ordering import renumber
from downrange.plans.models.preparation import prepare_dataset
from downrange.runtime import (
    checkpoint,
    checkpoint_as_table,
    create_local_df,
    resolve_output_dir,
)
from downrange.sources.outputs import StoredTable, write_report

_PREDICTION_SCHEMA = (
    "batch_id bigint, position bigint, row_id bigint, class int, role string, n_features int,"
    " c double, probability double, prediction int"
)


def landing_predictions_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    grid: Grid | None = None,
    n_folds: int = FOLDS,
    seed: int = SEED,
    from_files: bool = False,
) -> DataFrame:
    """Tune a logistic model on the paired records of all deliveries, and score every record.

    Feature names come from the header of the first record's file; other files are aligned by
    column name. A record's ``role`` is 'train' or 'test' if it has all features and a class label,
    'pending' if only the label is missing, and otherwise 'incomplete', which gets no prediction.
    Writes ``unequal_batches``, ``rows_left_out``, ``fold_scores``, ``model`` and ``predictions``.

    Args:
        grid: values of ``c`` to search instead of the defaults, as {"c": [...]}.
        from_files: read one delivery's CSV files from ``features`` and ``labels`` in ``input_dir``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    predictions_table = StoredTable(spark, f"{output_root}/predictions")
    pairing = pair_by_position(
        load_deliveries(spark, input_dir, ["features", "labels"], from_files)
    )
    unequal_batches = StoredTable(spark, f"{output_root}/unequal_batches").replace(
        pairing.unequal
    )
    rows = renumber(pairing.records, ["batch_id", "position"], "row_id")
    if not (first_row := rows.filter(F.col("row_id") == 1).first()):
        return predictions_table.replace(create_local_df(spark, [], _PREDICTION_SCHEMA))
    header = (
        pairing.headers.filter(F.col("file_id") == first_row.file_id).first().header
    )
    feature_names = list(dict.fromkeys(header))

    examples = checkpoint(_align_features_by_name(rows, pairing, feature_names))
    is_complete = has_all_features()
    has_class = F.col("class").isNotNull()
    excluded = {
        "unequal_batches": unequal_batches,
        "incomplete": examples.filter(~is_complete),
    }
    excluded_counts = {reason: df.count() for reason, df in excluded.items()}
    write_report(spark, f"{output_root}/rows_left_out", excluded_counts)

    data = prepare_dataset(
        examples.select("row_id", "features", "class"), feature_names, seed
    )
    with TrainingSet(assign_stratified_folds(data.train, n_folds)) as training_set:
        search = grid_search(training_set, LOGISTIC, grid, n_folds, seed)
    StoredTable(spark, f"{output_root}/fold_scores").replace(search.scores)
    data.save(search.model, f"{output_root}/model")

    classifier = Classifier.load(spark, f"{output_root}/model")
    examples = _align_features_by_name(rows, pairing, list(classifier.features))
    role = F.when(is_complete, "pending").otherwise("incomplete")
    split_df = train_test_split(
        examples.filter(is_complete & has_class), seed=seed
    ).union(examples.filter(~(is_complete & has_class)).withColumn("split", role))
    is_scored = F.col("split") != "incomplete"
    predictions = classifier.predict(split_df).select(
        "batch_id",
        "position",
        "row_id",
        "class",
        F.col("split").alias("role"),
        F.lit(len(feature_names)).alias("n_features"),
        F.lit(float(search.best_params["c"])).alias("c"),
        *(
            F.when(is_scored, F.col(name)).alias(name)
            for name in ("probability", "prediction")
        ),
    )
    return predictions_table.replace(predictions)


def _align_features_by_name(
    rows: DataFrame, pairing: PairingResult, feature_names: list[str]
) -> DataFrame:
    """Reorder each record's features to match ``feature_names``, with null for missing ones."""
    positions = F.transform(
        F.lit(feature_names), lambda name: F.array_position("header", name).cast("int")
    )
    positions_by_file = checkpoint_as_table(
        pairing.headers.select("file_id", positions.alias("places"))
    )
    features = F.transform("places", lambda position: F.get("features", position - 1))
    return (
        skew_aware_join(rows, positions_by_file, "file_id")
        .withColumn("features", features)
        .drop("places")
    )
