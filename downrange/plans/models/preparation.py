"""Profile, impute, scale and split the training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, NumericType

from downrange.ml.features import (
    Scaler,
    assemble_features,
    compute_feature_statistics,
    impute_with_means,
    is_valid_example,
    standardize,
)
from downrange.ml.saving import Classifier, Model
from downrange.ml.splits import (
    FOLDS,
    SEED,
    TEST_FRACTION,
    part,
    assign_stratified_folds,
    train_test_split,
)
from downrange.runtime import (
    checkpoint,
    create_local_df,
    resolve_output_dir,
    run_concurrently,
)
from downrange.sources.outputs import new_version, write_document
from downrange.sources.tables import SchemaError, validate_schema, table_path

FEATURES = (
    "program_day",
    "payload_mass",
    "flights",
    "block",
    "reused_count",
    "site_lat",
    "site_lon",
    "grid_fins",
    "reused",
    "legs",
    "orbit_low",
    "orbit_polar",
    "orbit_transfer",
    "orbit_escape",
    "pad_at_sea",
    "core_count",
)


@dataclass(frozen=True)
class PreparedDataset:
    """Valid examples split into train and test sets, standardized if ``scaler`` is set."""

    train: DataFrame
    test: DataFrame
    features: Sequence[str]
    scaler: Scaler | None

    def save(self, model: Model, root: str, tag: str | None = None) -> None:
        """Save a model with the feature names and scaler it needs to score unscaled rows."""
        Classifier(model, self.features, self.scaler).save(
            self.train.sparkSession, root, tag
        )


def to_examples(training_rows: DataFrame) -> DataFrame:
    """Convert a batch or streaming ``training_rows`` DataFrame to examples."""
    return assemble_features(training_rows, "row_id", FEATURES, "class")


def load_examples(
    spark: SparkSession, input_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Load all training rows, valid or not, as examples with numeric or boolean ``features``."""
    df = spark.read.parquet(table_path(input_dir, "training_rows"))
    validate_schema(df, "row_id bigint, class int", "training_rows")
    numeric_columns = {
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, BooleanType))
    }
    if invalid_features := [name for name in features if name not in numeric_columns]:
        raise SchemaError(
            f"training_rows: {', '.join(invalid_features)} must be numeric or boolean columns"
        )
    return assemble_features(df, "row_id", features, "class")


def load_prepared_dataset(
    spark: SparkSession,
    input_dir: str,
    features: Sequence[str] = FEATURES,
    scale: bool = True,
) -> PreparedDataset:
    """Load the training rows and apply ``prepare_dataset``."""
    return prepare_dataset(
        load_examples(spark, input_dir, features), features, scale=scale
    )


def prepare_dataset(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    scale: bool = True,
) -> PreparedDataset:
    """Split the valid examples into train and test sets, optionally standardized over both."""
    valid_df = checkpoint(examples.filter(is_valid_example()))
    split_df, scaler = run_concurrently(
        examples.sparkSession,
        [
            lambda: train_test_split(valid_df, seed=seed),
            lambda: Scaler.fit(valid_df, features) if scale else None,
        ],
    )
    if scaler:
        split_df = scaler.transform(split_df)
    return PreparedDataset(
        part(split_df, "train"), part(split_df, "test"), features, scaler
    )


def feature_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each feature over all rows: missing count, mean, population stddev and range."""
    feature_names = create_local_df(
        spark, enumerate(FEATURES), "index int, feature string"
    )
    profile = feature_names.join(
        compute_feature_statistics(load_examples(spark, input_dir)), "index", "left"
    )
    return profile.drop("index").fillna(0, ["n_present", "n_missing"])


def impute_feature_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's feature vector, imputing null and non-finite values with column means."""
    examples = load_examples(spark, input_dir)
    imputed_df = impute_with_means(examples, Scaler.fit(examples, FEATURES).means)
    return imputed_df.select("row_id", "features", "n_filled", "class")


def standardize_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the valid rows, saving the means and stddevs to ``scaler`` for later scoring."""
    valid_df = load_examples(spark, input_dir).filter(is_valid_example())
    scaler = Scaler.fit(valid_df, FEATURES)
    write_document(
        spark, f"{resolve_output_dir(spark, output_dir)}/scaler", asdict(scaler)
    )
    return scaler.transform(valid_df)


def split_training_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the valid rows deterministically into ``train`` and ``test`` tables under ``split``."""
    split_df = train_test_split(
        load_examples(spark, input_dir).filter(is_valid_example()), test_share, seed
    )
    with new_version(
        spark, f"{resolve_output_dir(spark, output_dir)}/split"
    ) as version_dir:
        for split_name in ("train", "test"):
            part(split_df, split_name).write.parquet(f"{version_dir}/{split_name}")
    return split_df.select("row_id", "class", "split")


def standardize_on_train(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize both splits using only training set statistics, to avoid data leakage."""
    split_df = train_test_split(
        load_examples(spark, input_dir).filter(is_valid_example())
    )
    scaled_df = standardize(split_df, FEATURES, fit_on=part(split_df, "train"))
    return scaled_df.select("row_id", "split", "features")


def training_folds(
    spark: SparkSession, input_dir: str, n_folds: int = FOLDS
) -> DataFrame:
    """Assign the training rows to stratified cross-validation folds, without shuffling."""
    labels = load_examples(spark, input_dir).filter(is_valid_example()).drop("features")
    return assign_stratified_folds(
        part(train_test_split(checkpoint(labels)), "train"), n_folds
    )
