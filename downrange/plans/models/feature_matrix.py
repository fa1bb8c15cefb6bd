"""Build the classifiers' numeric feature matrix from raw launch records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.outcomes import class_label
from downrange.ml.encoding import OneHotFeatureEncoder
from downrange.operators.enrichment import LookupTables
from downrange.plans.launches.table import clean_launches
from downrange.plans.models.scoring import LAUNCH_FEATURES
from downrange.runtime import resolve_output_dir
from downrange.sources.outputs import StoredTable
from downrange.sources.tables import load_table

LAUNCH_CATEGORIES = ("orbit", "launch_site", "landing_pad", "serial")


def launch_feature_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout_dir: str | None = None,
) -> DataFrame:
    """Encode launches as ten unscaled numeric features, one-hot categoricals and a 0/1 label.

    Each distinct orbit, site, landing pad and core serial is a feature, and ``indicators`` lists
    the active ones for a launch. Writes ``feature_matrix``, and each feature's index, column and
    value to ``feature_layout``. Pass that directory as ``layout_dir`` to apply the same encoding
    to later launches.
    """
    output_root = resolve_output_dir(spark, output_dir)
    launches = clean_launches(
        load_table(spark, input_dir, "launches"), LookupTables.load(spark, input_dir)
    )
    if layout_dir:
        encoder = OneHotFeatureEncoder.load(spark, layout_dir)
    else:
        encoder = OneHotFeatureEncoder.fit(launches, LAUNCH_FEATURES, LAUNCH_CATEGORIES)
    encoder.save(f"{output_root}/feature_layout")
    matrix = encoder.transform(launches).select(
        "flight_number",
        class_label(F.col("outcome").startswith("True")).alias("class"),
        "numbers",
        "indicators",
        F.lit(encoder.n_features).cast("bigint").alias("n_features"),
    )
    return StoredTable(spark, f"{output_root}/feature_matrix").replace(matrix)
