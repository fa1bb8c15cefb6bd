"""Recover launch records from malformed HTML tables and measure their accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.text import normalize_whitespace
from downrange.operators.enrichment import LookupTables, enrich_launches
from downrange.operators.joins import skew_aware_join
from downrange.operators.table_repair import recover_launches
from downrange.runtime import checkpoint
from downrange.sources.tables import load_table

# Masses on the pages are rounded to at most the nearest 100 kg.
_MASS_TOLERANCE_KG = 50


def damaged_table_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recover clean, typed launch records from all pages, listing the ``repairs`` applied to each.

    Handles spans, shifted cells, changed headers and classes, footnotes and misnested markup.
    A value that matches multiple columns is dropped and its row is flagged as ``ambiguous``.
    """
    return recover_launches(
        load_table(spark, input_dir, "launch_pages").select("page_id", "html")
    )


def edited_table_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recover launch records from the hand-edited pages, whose wording varies from page to page."""
    return recover_launches(
        load_table(spark, input_dir, "edited_pages").select("page_id", "html")
    )


def recovery_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how often recovered values match the ``launches`` table, by repair type and field.

    Rows with repair 'none' are the baseline: a correct repair has a similar agreement rate. Only
    flight numbers that are unique in ``launches`` and values non-null on both sides are compared.
    """
    launches = load_table(spark, input_dir, "launches")
    fields = F.struct("date", "launch_site", "payload_mass", "orbit", "outcome")
    reference = (
        enrich_launches(launches, LookupTables.load(spark, input_dir))
        .groupBy("flight_number")
        .agg(F.when(F.count("*") == 1, F.any_value(fields)).alias("stored"))
    )
    join_key = F.col("flight_no").try_cast("bigint")
    recovered = damaged_table_recovery(spark, input_dir).withColumn(
        "flight_number", join_key
    )
    joined = skew_aware_join(checkpoint(recovered), reference, "flight_number")

    mass_error = F.abs(F.col("mass_kg") - F.col("stored.payload_mass"))
    landed = F.col("stored.outcome").startswith("True")
    field_matches = {
        "date": F.col("launch_date") == F.col("stored.date"),
        "launch_site": F.col("launch_site").startswith(
            normalize_whitespace(F.col("stored.launch_site"))
        ),
        "mass": F.when(~F.col("mass_is_estimate"), mass_error <= _MASS_TOLERANCE_KG),
        "orbit": F.substring_index("orbit", " ", 1)
        == normalize_whitespace(F.col("stored.orbit")),
        "landing": (F.col("landing_outcome") == "success") == landed,
    }
    comparisons = (
        joined.withColumns(field_matches)
        .withColumn("repair", F.explode_outer("repairs"))
        .fillna({"repair": "none"})
        .unpivot("repair", list(field_matches), "field", "agrees")
    )
    return comparisons.groupBy("repair", "field").agg(
        F.count("agrees").alias("n_compared"),
        F.avg(F.col("agrees").cast("int")).alias("agreement"),
    )
