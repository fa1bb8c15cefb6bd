"""Apply the logistic model to test rows, pending launches and raw launch records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.outcomes import class_label
from downrange.ml.features import (
    Scaler,
    assemble_features,
    has_all_features,
    is_valid_example,
)
from downrange.ml.linear import logistic_regression
from downrange.ml.metrics import confusion_matrix, threshold_curve
from downrange.ml.saving import Classifier
from downrange.operators.enrichment import LAUNCH_COLUMNS, LookupTables
from downrange.plans.launches.table import clean_launches
from downrange.plans.models.preparation import FEATURES, load_examples, prepare_dataset
from downrange.runtime import resolve_output_dir
from downrange.sources.outputs import StoredTable, compute_fingerprint, is_up_to_date
from downrange.sources.tables import load_table, table_path

# The numeric and boolean columns of the launch table.
LAUNCH_FEATURES = (
    "flight_number",
    "payload_mass",
    "flights",
    "grid_fins",
    "reused",
    "legs",
    "block",
    "reused_count",
    "longitude",
    "latitude",
)


def fit_landing_classifier(
    examples: DataFrame, features: Sequence[str] = FEATURES
) -> Classifier:
    """Standardize the valid ``examples`` and fit the logistic model on all of them."""
    valid_df = examples.filter(is_valid_example())
    scaler = Scaler.fit(valid_df, features)
    return Classifier(logistic_regression(scaler.transform(valid_df)), features, scaler)


def landing_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the logistic model's test predictions by true and predicted outcome."""
    data = prepare_dataset(load_examples(spark, input_dir))
    return confusion_matrix(logistic_regression(data.train).transform(data.test))


def landing_threshold_curve(
    spark: SparkSession, input_dir: str, n_steps: int = 20
) -> DataFrame:
    """Compute the test set's false positive/false negative trade-off across decision thresholds."""
    data = prepare_dataset(load_examples(spark, input_dir))
    return threshold_curve(
        logistic_regression(data.train).transform(data.test), n_steps
    )


def score_pending_launches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Train on all labelled launches, and predict those whose outcome is not yet known.

    The classifier is saved to ``model`` and reloaded for scoring. The result is also written to
    ``predictions``; launches with missing features are included with ``scored`` set to false.
    """
    output_root = resolve_output_dir(spark, output_dir)
    examples = load_examples(spark, input_dir, features)
    fit_landing_classifier(examples, features).save(spark, f"{output_root}/model")

    classifier = Classifier.load(spark, f"{output_root}/model")
    pending_df = load_examples(spark, input_dir, classifier.features).filter(
        F.col("class").isNull()
    )
    is_scored = F.col("scored")
    predictions = classifier.predict(
        pending_df.withColumn("scored", has_all_features())
    ).select(
        "row_id",
        "scored",
        *(
            F.when(is_scored, F.col(name)).alias(name)
            for name in ("probability", "prediction")
        ),
    )
    return StoredTable(spark, f"{output_root}/predictions").replace(predictions)


def launches_to_landing_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw launch records to landing predictions for the test set.

    The stages write ``labelled_launches``, ``model`` (including its scaler) and
    ``test_predictions``. A restart reuses the output of any stage completed on the same input.
    """
    output_root = resolve_output_dir(spark, output_dir)
    input_paths = [
        table_path(input_dir, name)
        for name in ("launches", *LookupTables.table_names())
    ]
    fingerprint = compute_fingerprint(spark, input_paths)

    def label_launches() -> DataFrame:
        launches = load_table(spark, input_dir, "launches")
        label = class_label(F.col("outcome").startswith("True"))
        cleaned_df = clean_launches(launches, LookupTables.load(spark, input_dir))
        return cleaned_df.select(*LAUNCH_COLUMNS, label.alias("class"))

    def fit_and_predict() -> DataFrame:
        labelled_table = StoredTable(spark, f"{output_root}/labelled_launches")
        labelled_df = labelled_table.reuse_or_build(fingerprint, label_launches)
        examples = assemble_features(
            labelled_df, "flight_number", LAUNCH_FEATURES, "class"
        )
        data = prepare_dataset(examples, LAUNCH_FEATURES)
        if not is_up_to_date(spark, f"{output_root}/model", fingerprint):
            data.save(
                logistic_regression(data.train), f"{output_root}/model", fingerprint
            )
        predictions = Classifier.load(spark, f"{output_root}/model").model.transform(
            data.test
        )
        flight_number = F.col("row_id").alias("flight_number")
        return predictions.select(flight_number, "class", "probability", "prediction")

    return StoredTable(spark, f"{output_root}/test_predictions").reuse_or_build(
        fingerprint, fit_and_predict
    )
