"""Reports on launch payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.numbers import finite_or_null, is_finite
from downrange.operators.enrichment import (
    EXCLUDED_ROCKET,
    deduplicate_launches,
    lookup_payload,
    lookup_rocket,
    select_single_flights,
    extract_foreign_keys,
)
from downrange.operators.shaping import exclude_value
from downrange.sources.tables import load_tables

MASS_PERCENTS = (5, 25, 50, 75, 95)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def explode_launch_payloads(launches: DataFrame, payloads: DataFrame) -> DataFrame:
    """Deduplicate launches and explode them to one row per payload, with its mass and orbit.

    A launch without payloads produces one row with a null ``payload_idx``.
    """
    launch_payloads = deduplicate_launches(launches, "payloads").select(
        "launch_id", F.posexplode_outer("payloads").alias("payload_idx", "payload_id")
    )
    return lookup_payload(
        launch_payloads,
        payloads,
        fact_keys=extract_foreign_keys(launches, "payload_id"),
    )


def launch_payload_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate payload counts, total mass and orbits per launch, including rideshare launches."""
    launch_payloads = explode_launch_payloads(
        *load_tables(spark, input_dir, "launches", "payloads")
    )
    return launch_payloads.groupBy("launch_id").agg(
        F.count("payload_idx").cast("int").alias("n_payloads"),
        F.count("payload_mass").cast("int").alias("n_weighed"),
        F.sum("payload_mass").alias("total_mass_kg"),
        F.sort_array(F.collect_set("orbit")).alias("orbits"),
    )


def landing_rate_by_orbit_and_mass(
    spark: SparkSession, input_dir: str, band_kg: int = 2000
) -> DataFrame:
    """Compute the landing rate per orbit and payload mass band.

    Covers the same launches as the launch table, but does not impute missing masses.
    """
    launches, rockets, payloads = load_tables(
        spark, input_dir, "launches", "rockets", "payloads"
    )
    raw_flights = select_single_flights(launches).select(
        "launch_id", "rocket", "payload_id", "landed"
    )
    flights = (
        raw_flights.distinct()
        .transform(lookup_rocket, rockets, fact_keys=raw_flights)
        .transform(exclude_value, "booster_version", EXCLUDED_ROCKET)
        .transform(lookup_payload, payloads, fact_keys=raw_flights)
    )
    mass_band = F.try_multiply(
        F.floor(finite_or_null(F.col("payload_mass")) / band_kg), F.lit(band_kg)
    )
    counts = flights.groupBy("orbit", mass_band.alias("mass_band_kg")).agg(
        F.count("*").alias("n_launches"), F.count_if("landed").alias("n_landed")
    )
    return counts.withColumn("landing_rate", F.col("n_landed") / F.col("n_launches"))


def approx_mass_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate five quantiles of launched payload mass per orbit, using mergeable sketches."""
    launch_payloads = explode_launch_payloads(
        *load_tables(spark, input_dir, "launches", "payloads")
    )
    payloads_with_mass = launch_payloads.filter(is_finite(F.col("payload_mass")))
    probabilities = [percent / 100 for percent in MASS_PERCENTS]
    orbit_stats = payloads_with_mass.groupBy("orbit").agg(
        F.count("*").alias("n_masses"),
        F.percentile_approx("payload_mass", probabilities, _QUANTILE_ACCURACY).alias(
            "masses"
        ),
    )
    mass_by_percentile = F.map_from_arrays(F.lit(list(MASS_PERCENTS)), "masses")
    quantiles = orbit_stats.select(
        "*", F.explode(mass_by_percentile).alias("percent", "mass_kg")
    )
    return quantiles.select("orbit", "percent", "n_masses", "mass_kg")
