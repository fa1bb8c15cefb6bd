"""Flattened exports of launch records, for tools that cannot read nested data."""

from pyspark.sql import DataFrame, SparkSession

from downrange.operators.enrichment import deduplicate_launches
from downrange.operators.shaping import flatten_structs, utc_date
from downrange.runtime import resolve_output_dir
from downrange.sources.files import scan_csv, write_csv, write_csv_file
from downrange.sources.tables import load_table


def flatten_launches(
    spark: SparkSession, input_dir: str, separator: str = "_"
) -> DataFrame:
    """Flatten the structs in the launch records to one column per leaf field."""
    return flatten_structs(load_table(spark, input_dir, "launches"), separator)


def launch_csv_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Export launches and their free-text details to ``launches_csv``, then read the export back.

    Quotes, backslashes, line breaks and surrounding whitespace are preserved; empty strings are
    read back as null. By default, writes a single file that is overwritten on each run. With
    ``in_parts``, which suits object stores, each run writes a new version as multiple part files,
    and a manifest points to the current version.
    """
    dated_launches = utc_date(
        load_table(spark, input_dir, "launches"), "date_utc", "date"
    )
    launches = deduplicate_launches(
        dated_launches, "flight_number", "date", "success", "details"
    )
    export_dir = f"{resolve_output_dir(spark, output_dir)}/launches_csv"
    if in_parts:
        export_dir = write_csv(launches, export_dir)
    else:
        write_csv_file(launches, f"{export_dir}/launches.csv")
    return scan_csv(spark, export_dir, launches.schema)
