"""Load and profile delivered CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.numbers import parse_decimal, parse_integer
from downrange.functions.text import matches_fully
from downrange.operators.deliveries import (
    SITE_COLUMNS,
    load_deliveries,
    pair_by_position,
    parse_site_records,
)
from downrange.operators.merging import append_new_sources, filter_new_sources
from downrange.runtime import checkpoint, resolve_output_dir, run_concurrently
from downrange.sources.csv_text import parse_csv_records, scan_csv_parts
from downrange.sources.outputs import StoredTable
from downrange.sources.tables import load_table


def ingest_site_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Load valid site records into ``site_records`` and invalid ones into ``quarantine``.

    Returns all records loaded so far, with their status. Previously loaded files are skipped.
    With ``from_files``, the input directory contains raw CSV files instead of tables.
    """
    if from_files:
        files = scan_csv_parts(spark, input_dir)
    else:
        deliveries = load_table(spark, input_dir, "csv_files")
        files = deliveries.filter(F.col("dataset") == "sites").select(
            "file_id", "content"
        )
    output_root = resolve_output_dir(spark, output_dir)
    target = StoredTable(spark, f"{output_root}/site_records")
    quarantine = StoredTable(spark, f"{output_root}/quarantine")

    records = checkpoint(
        parse_site_records(filter_new_sources(files, target, "file_id"))
    )
    is_valid = F.col("status") == "ok"
    rejected = (
        records.filter(~is_valid)
        .drop(*SITE_COLUMNS)
        .withColumnRenamed("status", "reason")
    )
    append_new_sources(quarantine, rejected, "file_id")
    target.append(records.filter(is_valid).drop("status"))

    all_records = target.read().unionByName(quarantine.read(), allowMissingColumns=True)
    status = F.coalesce("reason", F.lit("ok")).alias("status")
    return all_records.select("file_id", "record_no", status, *SITE_COLUMNS)


def training_set_from_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair feature and label records by position within a delivery, as they have no join key.

    Pairs are appended to ``training_set``. A delivery with mismatched record counts cannot be
    paired and is written to ``quarantine`` with both counts. Previously loaded deliveries are
    skipped. A late-arriving file for such a delivery is recorded in ``late_files``, because
    loading it could shift every position.
    """
    output_root = resolve_output_dir(spark, output_dir)
    target = StoredTable(spark, f"{output_root}/training_set")
    seen_files = StoredTable(spark, f"{output_root}/seen_files")
    all_files = load_deliveries(spark, input_dir, ["features", "labels"])
    new_files = filter_new_sources(all_files, target, "batch_id")

    def record_late_files() -> None:
        append_new_sources(seen_files, new_files.select("file_id"), "file_id")
        if target.exists():
            late_files = filter_new_sources(
                all_files.drop("content"), seen_files, "file_id"
            )
            append_new_sources(
                StoredTable(spark, f"{output_root}/late_files"), late_files, "file_id"
            )

    paired, _ = run_concurrently(
        spark, [partial(pair_by_position, new_files), record_late_files]
    )
    append_new_sources(
        StoredTable(spark, f"{output_root}/quarantine"), paired.unequal, "batch_id"
    )
    target.append(paired.records.drop("file_id"))
    return target.read()


def csv_schema_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all records with the expected field count."""
    files = load_table(spark, input_dir, "csv_files").select("file_id", "content")
    records = parse_csv_records(files, with_header_row=True).filter(
        F.size("fields") == F.col("width")
    )
    fields = records.select(
        "file_id",
        (F.col("record_no") > 0).alias("is_data"),
        F.posexplode("fields").alias("column_idx", "text"),
    )
    text = F.col("text")
    has_value = F.col("is_data") & (text != "")
    # Candidate types, ordered narrowest first.
    type_checks = {
        "bigint": parse_integer(text).isNotNull(),
        "double": parse_decimal(text).isNotNull(),
        "boolean": matches_fully(text, "(?i)true|false"),
    }
    counts = fields.groupBy("file_id", "column_idx").agg(
        F.collect_list(F.when(~F.col("is_data"), text))[0].alias("column_name"),
        F.count_if(has_value).alias("n_values"),
        F.count_if(F.col("is_data") & (text == "")).alias("n_empty"),
        *(
            F.count_if(has_value & check).alias(f"n_{dtype}")
            for dtype, check in type_checks.items()
        ),
    )
    inferred_type = F.when(F.col("n_values") == 0, "empty")
    for dtype in type_checks:
        inferred_type = inferred_type.when(
            F.col(f"n_{dtype}") == F.col("n_values"), dtype
        )
    return counts.select(
        "file_id",
        "column_idx",
        "column_name",
        inferred_type.otherwise("string").alias("inferred_type"),
        "n_values",
        "n_empty",
    )
