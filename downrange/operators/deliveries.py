"""Parse delivered site, feature and label CSV files into typed rows."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.numbers import parse_decimal, parse_integer
from downrange.functions.text import empty_to_null
from downrange.operators.grouping import row_count
from downrange.operators.joins import skew_aware_join
from downrange.operators.ordering import (
    align_by_position,
    add_running_totals_and_lags,
    renumber,
)
from downrange.runtime import checkpoint, checkpoint_as_table
from downrange.sources.csv_text import (
    parse_csv_records,
    header_position,
    get_field_by_name,
    scan_csv_parts,
)
from downrange.sources.tables import SchemaError, load_table

# Site file schema: output column name -> (CSV header, parser).
SITE_COLUMNS = {
    "launch_site": ("Launch Site", empty_to_null),
    "lat": ("Lat", parse_decimal),
    "lon": ("Long", parse_decimal),
    "class": ("class", lambda text: parse_integer(text, "int")),
}

LABEL_HEADER = "Class"

_FILE_COLUMNS = (
    "file_id",
    "batch_id",
    "dataset",
    "file_no",
    "records_before",
    "content",
)


class PairingResult(NamedTuple):
    """The result of pairing feature and label records."""

    # batch_id, position, features (in file column order), class, and the feature file's file_id.
    records: DataFrame
    # batch_id, n_features and n_labels of the batches skipped because their record counts differ.
    unequal: DataFrame
    # file_id and header of each feature file.
    headers: DataFrame


def load_deliveries(
    spark: SparkSession,
    input_dir: str,
    datasets: Sequence[str],
    from_files: bool = False,
) -> DataFrame:
    """Load the delivered files for ``datasets``, using the schema of the ``csv_files`` table.

    With ``from_files``, read raw CSV files as a single batch ordered by path. The files are directly
    in ``input_dir``, or in one subdirectory per dataset if there are several datasets. Large files
    are split into multiple parts.
    """
    if not from_files:
        return load_table(spark, input_dir, "csv_files").filter(
            F.col("dataset").isin(*datasets)
        )

    def scan_dataset(dataset: str) -> DataFrame:
        dataset_dir = f"{input_dir}/{dataset}" if len(datasets) > 1 else input_dir
        return scan_csv_parts(spark, dataset_dir).withColumn("dataset", F.lit(dataset))

    files = reduce(DataFrame.union, map(scan_dataset, datasets))
    file_numbers = checkpoint_as_table(
        renumber(files.select("path").distinct(), ["path"], "file_no")
    )
    return skew_aware_join(files, file_numbers, "path").withColumn(
        "batch_id", F.lit(1).cast("bigint")
    )


def parse_site_records(files: DataFrame) -> DataFrame:
    """Parse site files by header name and add a validation ``status`` to each record.

    The status is the first that applies of 'missing_column', 'bad_width' and 'bad_value', otherwise
    'ok'. Values are null for invalid records and for empty fields.
    """
    missing_column_checks = []
    bad_value_checks = []
    parsed_columns = {}
    for name, (header, parse) in SITE_COLUMNS.items():
        parsed_columns[name] = parse(get_field_by_name(header))
        missing_column_checks.append(header_position(header) == 0)
        bad_value_checks.append(
            (get_field_by_name(header) != "") & F.col(name).isNull()
        )
    status = (
        F.when(reduce(operator.or_, missing_column_checks), "missing_column")
        .when(F.size("fields") != F.col("width"), "bad_width")
        .when(reduce(operator.or_, bad_value_checks), "bad_value")
        .otherwise("ok")
    )
    headers = [header for header, _ in SITE_COLUMNS.values()]
    records = (
        parse_csv_records(files, headers)
        .withColumns(parsed_columns)
        .withColumn("status", status)
    )
    return records.select(
        *files.drop("content", "records_before").columns,
        "record_no",
        "status",
        *(
            F.when(F.col("status") == "ok", F.col(name)).alias(name)
            for name in SITE_COLUMNS
        ),
    )


def feature_value(text: Column) -> Column:
    """Parse a feature field as a number: 'True' is 1, 'False' is 0, other non-numeric text is null."""
    return (
        F.when(text == "True", 1.0)
        .when(text == "False", 0.0)
        .otherwise(parse_decimal(text))
    )


def parse_label() -> Column:
    """Parse the class of a label record as 0, 1 or null."""
    text = get_field_by_name(LABEL_HEADER)
    return F.when(text.isin("0", "1"), text.try_cast("int"))


def pair_by_position(files: DataFrame) -> PairingResult:
    """Pair record i of each batch's feature files with record i of its label files.

    Positions come from running totals of per-file record counts, which avoids sorting the records.
    """
    is_feature = F.col("dataset") == "features"
    parsed_columns = {
        "features": F.when(is_feature, F.transform("fields", feature_value)),
        "class": F.when(~is_feature, parse_label()),
        "header": F.when(is_feature, F.col("header")),
    }
    projected = files.select([name for name in files.columns if name in _FILE_COLUMNS])
    parsed = parse_csv_records(
        projected.filter(F.col("dataset").isin("features", "labels")), [LABEL_HEADER]
    )
    records = checkpoint(parsed.withColumns(parsed_columns).drop("fields"))

    partition_keys = ["batch_id", "dataset"]
    file_order = ["file_no", "file_id"]
    file_counts = checkpoint_as_table(
        row_count(records, [*partition_keys, *file_order], "size")
    )
    batch_counts = file_counts.groupBy("batch_id").agg(
        F.zeroifnull(F.sum(F.when(is_feature, F.col("size")))).alias("n_features"),
        F.zeroifnull(F.sum(F.when(~is_feature, F.col("size")))).alias("n_labels"),
    )
    mismatched_batches = batch_counts.filter(F.col("n_features") != F.col("n_labels"))
    valid_files = skew_aware_join(
        file_counts, mismatched_batches, "batch_id", "left_anti"
    )
    offsets = add_running_totals_and_lags(
        valid_files, partition_keys, file_order, totals={"before": F.col("size")}
    )
    offsets = checkpoint_as_table(offsets.select("file_id", "before"))

    position = F.col("before") + F.col("record_no")
    numbered = skew_aware_join(records, offsets, "file_id").withColumn(
        "position", position
    )
    join_keys = ["batch_id", "position"]
    features = numbered.filter(is_feature).select(*join_keys, "features", "file_id")
    labels = numbered.filter(~is_feature).select(*join_keys, "class")
    headers = records.select("file_id", "header").dropna()
    return PairingResult(features.join(labels, join_keys), mismatched_batches, headers)


def load_examples_from_csv(
    spark: SparkSession, feature_dir: str, label_dir: str
) -> tuple[DataFrame, list[str]]:
    """Load feature and label CSV files, ordered by path, and pair their records by position.

    Returns the examples, with the position as ``row_id``, and the feature names.
    """
    features, labels = (
        checkpoint(
            parse_csv_records(
                scan_csv_parts(spark, directory).drop("file_id"), [LABEL_HEADER]
            )
        )
        for directory in (feature_dir, label_dir)
    )
    headers = features.select("header").dropna().distinct().take(2)
    if len(headers) != 1:
        raise SchemaError(f"{feature_dir} must hold records, all under the same header")
    if unlabelled_record := labels.filter(header_position(LABEL_HEADER) == 0).first():
        raise SchemaError(f"{unlabelled_record.path} lacks the column {LABEL_HEADER}")
    # A record with the wrong field count keeps its position, but its values are unreliable.
    has_valid_width = F.size("fields") == F.col("width")
    feature_values = F.when(has_valid_width, F.transform("fields", feature_value))
    sort_keys = ["path", "record_no"]
    examples = align_by_position(
        features.select(*sort_keys, feature_values.alias("features")),
        labels.select(*sort_keys, parse_label().alias("class")),
        sort_keys,
        sort_keys,
        out="row_id",
    )
    return examples, headers[0].header
