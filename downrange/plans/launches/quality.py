"""Data quality reports on launches: filtered records, missing values and unresolved lookups."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.operators.enrichment import (
    CUTOFF_DATE,
    EXCLUDED_ROCKET,
    LookupTables,
    enrich_launches,
    lookup_rocket,
    extract_foreign_keys,
)
from downrange.operators.grouping import row_count
from downrange.operators.joins import skew_aware_join
from downrange.operators.missing import null_counts
from downrange.operators.shaping import utc_date
from downrange.sources.tables import load_table, load_tables

_FOREIGN_KEY_BY_ENTITY = {
    "rockets": "rocket",
    "launchpads": "launchpad",
    "payloads": "payload_id",
    "cores": "core_id",
}


def launch_filter_funnel(
    spark: SparkSession,
    input_dir: str,
    cutoff: dt.date = CUTOFF_DATE,
    excluded_rocket: str = EXCLUDED_ROCKET,
) -> DataFrame:
    """Count the records that each cleaning rule keeps and drops, in one pass over the launches."""
    launches = utc_date(
        load_table(spark, input_dir, "launches"), "date_utc", "date"
    ).select(
        "launch_id",
        "rocket",
        "date",
        F.array_size("cores").alias("n_cores"),
        F.array_size("payloads").alias("n_payloads"),
    )
    deduplicated = row_count(launches, launches.columns, "n_copies")
    enriched = lookup_rocket(deduplicated, load_table(spark, input_dir, "rockets"))
    rules = {
        "distinct": F.lit(True),
        "one_core": F.col("n_cores") == 1,
        "one_payload": F.col("n_payloads") == 1,
        "dated": F.col("date").isNotNull(),
        "until_cutoff": F.col("date") <= cutoff,
        "rocket_kept": ~F.col("booster_version").eqNullSafe(excluded_rocket),
    }
    stage_count_exprs = {"raw": F.zeroifnull(F.sum("n_copies"))}
    passes_rules = F.lit(True)
    for stage, rule in rules.items():
        passes_rules &= rule
        stage_count_exprs[stage] = F.count_if(passes_rules)

    counts = enriched.agg(F.array(*stage_count_exprs.values()).alias("counts"))
    stages = counts.select("counts", F.posexplode("counts").alias("index", "n_kept"))
    index = F.col("index")
    return stages.select(
        (index + 1).alias("stage_no"),
        F.lit(list(stage_count_exprs))[index].alias("stage"),
        "n_kept",
        F.zeroifnull(F.get("counts", index - 1) - F.col("n_kept")).alias("n_dropped"),
    )


def launch_null_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing values in each launch table column, before and after mass imputation."""
    launches = load_table(spark, input_dir, "launches")
    enriched = enrich_launches(launches, LookupTables.load(spark, input_dir))
    counts = null_counts(enriched.drop("launch_id"))
    n_missing = F.col("n_missing")
    # Mean imputation fills every missing mass as long as at least one mass is known.
    is_imputed = (F.col("column_name") == "payload_mass") & (
        n_missing < F.col("n_rows")
    )
    return counts.select(
        "column_name",
        "n_rows",
        n_missing.alias("n_missing_before"),
        F.when(is_imputed, 0).otherwise(n_missing).alias("n_missing_after"),
    )


def unresolved_lookups(spark: SparkSession, input_dir: str) -> DataFrame:
    """List distinct launch foreign keys missing from the lookup tables, so each is fetched once."""
    launches, *lookups = load_tables(
        spark, input_dir, "launches", *_FOREIGN_KEY_BY_ENTITY
    )
    unresolved_dfs = [
        _find_unresolved_references(launches, *lookup)
        for lookup in zip(_FOREIGN_KEY_BY_ENTITY, lookups)
    ]
    # Few IDs are unresolved, so deduplicating after the anti joins is cheaper than before them.
    return (
        reduce(DataFrame.unionByName, unresolved_dfs)
        .distinct()
        .groupBy("entity", "id")
        .agg(
            F.count("*").alias("n_references"),
            F.count_distinct("launch_id").alias("n_launches"),
            F.min("flight_number").alias("first_flight_number"),
        )
    )


def _find_unresolved_references(
    launches: DataFrame, entity: str, lookup_df: DataFrame
) -> DataFrame:
    foreign_key = _FOREIGN_KEY_BY_ENTITY[entity]
    references = (
        extract_foreign_keys(launches, foreign_key)
        .withColumnRenamed(foreign_key, "id")
        .dropna(subset="id")
    )
    unresolved = skew_aware_join(references, lookup_df.select("id"), "id", "left_anti")
    return unresolved.withColumn("entity", F.lit(entity))
