"""Filter launches for modelling and enrich them from the lookup tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.numbers import nan_to_null
from downrange.functions.outcomes import outcome_label
from downrange.operators.joins import lookup_join
from downrange.operators.shaping import (
    exclude_value,
    extract_fields,
    filter_array_size,
    filter_until,
    unwrap_first,
    utc_date,
)
from downrange.sources.tables import load_tables

# The last date included in the launch table, and the early small rocket excluded from it.
CUTOFF_DATE = dt.date(2020, 11, 13)
EXCLUDED_ROCKET = "Orvane 1"

# Source columns required to build the launch table.
SOURCE_COLUMNS = (
    "launch_id",
    "flight_number",
    "date_utc",
    "rocket",
    "launchpad",
    "payloads",
    "cores",
)

# Output columns of the launch table, in order.
LAUNCH_COLUMNS = (
    "flight_number",
    "date",
    "booster_version",
    "payload_mass",
    "orbit",
    "launch_site",
    "outcome",
    "flights",
    "grid_fins",
    "reused",
    "legs",
    "landing_pad",
    "block",
    "reused_count",
    "serial",
    "longitude",
    "latitude",
)

# Maps the fields of a core flight struct to their output column names.
_CORE_FLIGHT_COLUMNS = {
    "core": "core_id",
    "flight": "flights",
    "gridfins": "grid_fins",
    "reused": "reused",
    "legs": "legs",
    "landpad": "landing_pad",
    "landing_success": "landed",
}


@dataclass(frozen=True)
class LookupTables:
    """The four dimension tables that launches reference by foreign key."""

    rockets: DataFrame
    launchpads: DataFrame
    payloads: DataFrame
    cores: DataFrame

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names under which the tables are stored."""
        return [field.name for field in fields(cls)]

    @classmethod
    def load(cls, spark: SparkSession, input_dir: str) -> LookupTables:
        """Read the tables from ``input_dir`` and validate their schemas."""
        return cls(*load_tables(spark, input_dir, *cls.table_names()))


def deduplicate_launches(launches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per launch with ``launch_id`` and ``columns``.

    Rows that share an id are exact duplicates, so only the selected columns need to be shuffled.
    """
    return launches.select("launch_id", *columns).distinct()


def extract_foreign_keys(launches: DataFrame, key: str) -> DataFrame:
    """Return ``launch_id``, ``flight_number``, ``place`` and ``key`` per foreign key reference.

    ``key`` is 'rocket', 'launchpad', 'payload_id' or 'core_id'. Duplicates and null ids are kept
    and there is no shuffle, so the result is also cheap to sample for skewed keys.
    """
    id_arrays = {
        "rocket": F.array("rocket"),
        "launchpad": F.array("launchpad"),
        "payload_id": F.col("payloads"),
        "core_id": F.col("cores.core"),
    }
    exploded_ids = F.posexplode_outer(id_arrays[key]).alias("place", key)
    return launches.select("launch_id", "flight_number", exploded_ids)


def describe_core_flight(df: DataFrame, struct: str) -> DataFrame:
    """Flatten one struct from a launch's ``cores`` into columns and add the landing ``outcome``."""
    outcome = outcome_label(
        F.col(f"{struct}.landing_success"), F.col(f"{struct}.landing_type")
    )
    flattened = extract_fields(df, struct, _CORE_FLIGHT_COLUMNS).withColumn(
        "outcome", outcome
    )
    return flattened.drop(struct)


def select_single_flights(
    launches: DataFrame, cutoff: dt.date = CUTOFF_DATE
) -> DataFrame:
    """Select and flatten single-core, single-payload launches up to ``cutoff``.

    Duplicates are kept.
    """
    array_columns = ["cores", "payloads"]
    return (
        launches.select(*SOURCE_COLUMNS)
        .transform(filter_array_size, array_columns)
        .transform(unwrap_first, array_columns)
        .transform(utc_date, "date_utc", "date")
        .transform(filter_until, "date", cutoff)
        .transform(describe_core_flight, "cores")
        .withColumnRenamed("payloads", "payload_id")
        .drop("date_utc")
    )


def lookup_rocket(df: DataFrame, rockets: DataFrame, **options) -> DataFrame:
    """Add ``booster_version`` by joining on ``rocket``. Options are passed to ``lookup_join``."""
    return lookup_join(df, rockets, "rocket", {"name": "booster_version"}, **options)


def lookup_site(df: DataFrame, launchpads: DataFrame, **options) -> DataFrame:
    """Add ``launch_site``, ``longitude`` and ``latitude`` by joining on ``launchpad``."""
    columns = {"name": "launch_site", "longitude": "longitude", "latitude": "latitude"}
    return lookup_join(df, launchpads, "launchpad", columns, **options)


def lookup_payload(df: DataFrame, payloads: DataFrame, **options) -> DataFrame:
    """Add ``payload_mass`` (NaN becomes null) and ``orbit`` by joining on ``payload_id``."""
    cleaned_payloads = payloads.withColumn("mass_kg", nan_to_null(F.col("mass_kg")))
    columns = {"mass_kg": "payload_mass", "orbit": "orbit"}
    return lookup_join(df, cleaned_payloads, "payload_id", columns, **options)


def lookup_core(df: DataFrame, cores: DataFrame, **options) -> DataFrame:
    """Add ``block``, ``reused_count`` and ``serial`` by joining on ``core_id``."""
    columns = {"block": "block", "reuse_count": "reused_count", "serial": "serial"}
    return lookup_join(df, cores, "core_id", columns, **options)


def enrich_flights(
    flights: DataFrame,
    lookups: LookupTables,
    excluded_rocket: str = EXCLUDED_ROCKET,
    **options,
) -> DataFrame:
    """Enrich ``select_single_flights`` output, returning ``launch_id`` and ``LAUNCH_COLUMNS``.

    Flights are not renumbered and missing masses are not imputed at this stage. The rocket is
    joined first, so that excluded launches are filtered out before the joins with large tables.
    """
    return (
        flights.transform(lookup_rocket, lookups.rockets, **options)
        .transform(exclude_value, "booster_version", excluded_rocket)
        .transform(lookup_payload, lookups.payloads, **options)
        .transform(lookup_core, lookups.cores, **options)
        .transform(lookup_site, lookups.launchpads, **options)
        .select("launch_id", *LAUNCH_COLUMNS)
    )


def enrich_launches(
    launches: DataFrame,
    lookups: LookupTables,
    cutoff: dt.date = CUTOFF_DATE,
    excluded_rocket: str = EXCLUDED_ROCKET,
) -> DataFrame:
    """Filter, deduplicate and enrich nested launch records."""
    flights = select_single_flights(launches, cutoff)
    return enrich_flights(
        flights.distinct(), lookups, excluded_rocket, fact_keys=flights
    )
