"""Reports on first-stage flights and landings, including multi-core launches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downrange.functions.dates import parse_iso_timestamp, to_utc_date
from downrange.functions.outcomes import class_label
from downrange.operators.enrichment import (
    describe_core_flight,
    deduplicate_launches,
    lookup_core,
    lookup_rocket,
    extract_foreign_keys,
)
from downrange.operators.grouping import row_count
from downrange.operators.ordering import add_running_totals_and_lags
from downrange.sources.tables import load_table, load_tables

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_LOG2_REGISTERS = 14


def explode_core_flights(launches: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate launches and explode them to one row per core, retaining ``columns``.

    ``columns`` may also include the derived columns ``launched_at`` and ``year``, both in UTC.
    """
    dated_launches = launches.withColumn(
        "launched_at", parse_iso_timestamp(F.col("date_utc"))
    ).withColumn("year", F.year(to_utc_date(F.col("launched_at"))))
    flights = deduplicate_launches(dated_launches, *columns, "cores").select(
        "launch_id", *columns, F.posexplode("cores").alias("core_idx", "core")
    )
    return describe_core_flight(flights, "core")


def launch_core_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each core flight with core attributes, landing outcome and class label."""
    launches, cores = load_tables(spark, input_dir, "launches", "cores")
    flights = lookup_core(
        explode_core_flights(launches),
        cores,
        fact_keys=extract_foreign_keys(launches, "core_id"),
    )
    return flights.select(
        "launch_id",
        "core_idx",
        "core_id",
        "flights",
        "grid_fins",
        "reused",
        "legs",
        "landing_pad",
        "block",
        "reused_count",
        "serial",
        "outcome",
        class_label(F.col("landed")).alias("class"),
    )


def landing_outcomes_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count and share of each landing outcome per rocket and year."""
    launches, rockets = load_tables(spark, input_dir, "launches", "rockets")
    flights = lookup_rocket(
        explode_core_flights(launches, "rocket", "year"), rockets, fact_keys=launches
    )
    counts = row_count(flights, ["booster_version", "year", "outcome"], "n_flights")
    total_flights = F.sum("n_flights").over(
        Window.partitionBy("booster_version", "year")
    )
    return counts.withColumn("share", F.col("n_flights") / total_flights)


def core_reuse_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each core's flight sequence, with turnaround in days and prior landing count.

    Flights without a core ID or a valid launch timestamp are excluded.
    """
    launches, cores = load_tables(spark, input_dir, "launches", "cores")
    flights = (
        explode_core_flights(launches, "launched_at")
        .dropna(subset=["core_id", "launched_at"])
        .select("launch_id", "core_idx", "core_id", "launched_at", "flights", "landed")
    )
    launch_date = to_utc_date(F.col("launched_at"))
    history = add_running_totals_and_lags(
        flights,
        by=["core_id"],
        order=["launched_at", "launch_id", "core_idx"],
        totals={
            "earlier_flights": F.lit(1),
            "earlier_landings": class_label(F.col("landed")),
        },
        previous={"previous_day": launch_date},
    )
    return lookup_core(
        history, cores, fact_keys=extract_foreign_keys(launches, "core_id")
    ).select(
        "launch_id",
        "core_idx",
        "core_id",
        "serial",
        (F.col("earlier_flights") + 1).alias("flight_seq"),
        F.col("flights").alias("reported_flight"),
        F.datediff(launch_date, "previous_day").alias("days_since_previous"),
        "earlier_landings",
    )


def approx_distinct_cores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct core count for each launchpad, per year and overall (period 'all').

    Builds one HyperLogLog sketch per launchpad and year, then merges them for the overall count.
    """
    flights = explode_core_flights(
        load_table(spark, input_dir, "launches"), "launchpad", "year"
    )
    yearly_sketches = (
        flights.dropna(subset=["launchpad", "year", "core_id"])
        .groupBy("launchpad", "year")
        .agg(
            F.count("*").alias("n_flights"),
            F.hll_sketch_agg(F.xxhash64("core_id"), _SKETCH_LOG2_REGISTERS).alias(
                "sketch"
            ),
        )
    )
    periods = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    return (
        yearly_sketches.withColumn("period", periods)
        .groupBy("launchpad", "period")
        .agg(
            F.sum("n_flights").alias("n_flights"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_cores"),
        )
    )
