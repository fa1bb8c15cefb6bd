"""Build and incrementally refresh the cleaned launch table.

The table has one row per single-core, single-payload launch on or before the cutoff date, omitting
the excluded rocket. Launches are renumbered 1..n, and missing masses are imputed with the mean.
"""

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from downrange.operators.enrichment import (
    CUTOFF_DATE,
    EXCLUDED_ROCKET,
    LAUNCH_COLUMNS,
    LookupTables,
    enrich_launches,
)
from downrange.operators.grouping import get_latest_per_key
from downrange.operators.missing import count_missing, impute_mean
from downrange.operators.ordering import renumber
from downrange.operators.shaping import select_columns
from downrange.runtime import checkpoint, resolve_output_dir
from downrange.sources.files import write_csv
from downrange.sources.outputs import StoredTable, write_report
from downrange.sources.responses import (
    RECENCY_COLUMNS,
    get_accepted_records,
    decode_responses,
    get_rejected_records,
)
from downrange.sources.tables import load_table

CSV_HEADERS = {name: name.title().replace("_", "") for name in LAUNCH_COLUMNS}

FIRST_BUILD_BEFORE = dt.date(2019, 1, 1)


def clean_launches(
    launches: DataFrame,
    lookups: LookupTables,
    cutoff: dt.date = CUTOFF_DATE,
    excluded_rocket: str = EXCLUDED_ROCKET,
) -> DataFrame:
    """Transform nested launch records into the launch table.

    The result also includes the lineage columns ``launch_id``, ``source_flight_number`` and
    ``mass_filled``, which are required for an incremental refresh.
    """
    return _renumber_and_impute(
        enrich_launches(launches, lookups, cutoff, excluded_rocket)
    )


def merge_new_launches(
    table: DataFrame,
    new_launches: DataFrame,
    lookups: LookupTables,
    cutoff: dt.date = CUTOFF_DATE,
    excluded_rocket: str = EXCLUDED_ROCKET,
) -> DataFrame:
    """Merge new launch records into a table produced by ``clean_launches``.

    Only ``new_launches`` is enriched, and launches already in the table are ignored. Flight
    numbers and imputed masses are then recomputed, so the result matches a full rebuild.
    """
    enriched = enrich_launches(new_launches, lookups, cutoff, excluded_rocket)
    inserts = enriched.join(table, "launch_id", "left_anti")
    return _renumber_and_impute(_restore_source_values(table).unionByName(inserts))


def launch_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = CUTOFF_DATE,
    excluded_rocket: str = EXCLUDED_ROCKET,
) -> DataFrame:
    """Build the launch table from the launch records and four lookup tables, and export it as CSV.

    Writes ``launch_table_csv`` and a ``missing_values`` report of per-column counts before
    imputation.
    """
    launches = load_table(spark, input_dir, "launches")
    table = clean_launches(
        launches, LookupTables.load(spark, input_dir), cutoff, excluded_rocket
    )
    return _export_csv(table, resolve_output_dir(spark, output_dir))


def launch_table_from_responses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = CUTOFF_DATE,
    excluded_rocket: str = EXCLUDED_ROCKET,
) -> DataFrame:
    """Build and export the launch table from the latest version of each launch in raw responses.

    Writes the same outputs as ``launch_table``, plus rejected responses and records to
    ``quarantine``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    lookups = LookupTables.load(spark, input_dir)
    responses = load_table(spark, input_dir, "api_responses")
    decoded = checkpoint(decode_responses(responses, "launches"))
    StoredTable(spark, f"{output_root}/quarantine").replace(
        get_rejected_records(decoded)
    )
    latest_records = get_latest_per_key(
        get_accepted_records(decoded), ["id"], RECENCY_COLUMNS
    ).withColumnRenamed("id", "launch_id")
    return _export_csv(
        clean_launches(latest_records, lookups, cutoff, excluded_rocket), output_root
    )


def launch_table_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_build_before: dt.date = FIRST_BUILD_BEFORE,
) -> DataFrame:
    """Build the launch table from records fetched before a given date, then merge in the rest.

    Returns each launch's current flight number and mass alongside those from the initial build.
    Late-arriving launches shift subsequent flight numbers, and new masses change the mean used
    for imputation.
    """
    launches = load_table(spark, input_dir, "launches")
    lookups = LookupTables.load(spark, input_dir)
    in_initial_load = F.col("fetched_at") < dt.datetime.combine(
        first_build_before, dt.time(), dt.UTC
    )

    target = StoredTable(spark, f"{resolve_output_dir(spark, output_dir)}/launch_table")
    initial_build = target.reuse_or_build(
        f"before-{first_build_before}",
        lambda: clean_launches(launches.filter(in_initial_load), lookups),
    )
    refreshed = target.replace(
        merge_new_launches(target.read(), launches.filter(~in_initial_load), lookups)
    )

    previous = initial_build.select(
        "launch_id",
        F.col("flight_number").alias("old_flight_number"),
        F.col("payload_mass").alias("old_payload_mass"),
    )
    current = refreshed.select(
        "launch_id", "flight_number", "payload_mass", "mass_filled"
    )
    return current.join(previous, "launch_id", "left")


def _renumber_and_impute(enriched: DataFrame) -> DataFrame:
    with_lineage = enriched.withColumns(
        {
            "source_flight_number": F.col("flight_number"),
            "mass_filled": F.col("payload_mass").isNull(),
        }
    )
    sort_order = [F.asc_nulls_last("source_flight_number"), F.asc("launch_id")]
    return impute_mean(
        renumber(with_lineage, sort_order, "flight_number"), ["payload_mass"]
    )


def _restore_source_values(table: DataFrame) -> DataFrame:
    source_values = {
        "flight_number": F.col("source_flight_number"),
        "payload_mass": F.when(~F.col("mass_filled"), F.col("payload_mass")),
    }
    return table.withColumns(source_values).drop("source_flight_number", "mass_filled")


def _export_csv(table: DataFrame, output_dir: str) -> DataFrame:
    """Write the table as CSV and report missing-value counts collected in the same pass."""
    missing_counts = {name: count_missing(table, name) for name in LAUNCH_COLUMNS}
    missing_counts["payload_mass"] = F.count_if("mass_filled")
    observation = Observation()
    observed = table.observe(
        observation, *(count.alias(name) for name, count in missing_counts.items())
    )
    write_csv(observed, f"{output_dir}/launch_table_csv", CSV_HEADERS)
    write_report(table.sparkSession, f"{output_dir}/missing_values", observation.get)
    return select_columns(table, LAUNCH_COLUMNS)
