"""Ingest delivered site CSV files and build a per-site report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.geo import haversine_distance, is_valid_point
from downrange.operators.deliveries import (
    SITE_COLUMNS,
    load_deliveries,
    parse_site_records,
)
from downrange.operators.map_layers import site_summary
from downrange.operators.proximity import nearest_feature, filter_valid_points
from downrange.plans.sites.surroundings import FEATURE_KINDS
from downrange.runtime import checkpoint, resolve_output_dir
from downrange.sources.outputs import StoredTable
from downrange.sources.tables import load_table


def site_report_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site_csv_dir: str | None = None,
) -> DataFrame:
    """Report each site's position, success rate and distances to the equator and nearest features.

    Launches are the valid records in the delivered site files, or in the CSV files in
    ``site_csv_dir``. Distances are null for sites without a valid position. Overwrites
    ``site_report``, and ``quarantine`` with each rejected record's file, position and reason.
    """
    files = load_deliveries(
        spark, site_csv_dir or input_dir, ["sites"], bool(site_csv_dir)
    )
    records = checkpoint(parse_site_records(files.drop("dataset")))
    is_valid = F.col("status") == "ok"
    output_root = resolve_output_dir(spark, output_dir)
    rejected = (
        records.filter(~is_valid)
        .drop(*SITE_COLUMNS)
        .withColumnRenamed("status", "reason")
    )
    StoredTable(spark, f"{output_root}/quarantine").replace(rejected)

    sort_key = F.struct("batch_id", "file_no", "file_id", "record_no")
    sites = checkpoint(
        site_summary(records.filter(is_valid).withColumn("row_id", sort_key))
    )
    features = filter_valid_points(load_table(spark, input_dir, "map_features"))
    valid_sites = filter_valid_points(sites.select("launch_site", "lat", "lon"))
    nearest = nearest_feature(valid_sites, features, "launch_site", FEATURE_KINDS)
    distances = (
        nearest.groupBy("launch_site")
        .pivot("kind", list(FEATURE_KINDS))
        .min("distance_km")
    )

    lat, lon = F.col("lat"), F.col("lon")
    equator_dist = F.when(
        is_valid_point(lat, lon), haversine_distance(lat, lon, F.lit(0.0), lon)
    )
    report = sites.join(distances, "launch_site", "left").select(
        *sites.columns,
        (F.col("n_success") / F.col("n_launches")).alias("success_rate"),
        equator_dist.alias("equator_km"),
        *(F.col(kind).alias(f"{kind}_km") for kind in FEATURE_KINDS),
    )
    return StoredTable(spark, f"{output_root}/site_report").replace(report)
