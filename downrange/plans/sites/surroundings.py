"""Proximity analysis for existing and candidate launch sites.

Distances are great-circle kilometres. Sites and map features with invalid coordinates are excluded
unless otherwise noted. If ``site_csv_dir`` is set, sites are read from its CSV files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.geo import haversine_distance, is_valid_point
from downrange.operators.map_layers import site_summary
from downrange.operators.proximity import (
    nearest_feature,
    proximity_flags,
    downsample_points,
    filter_valid_points,
    join_within_distance,
)
from downrange.plans.sites.positions import launch_sites, load_site_launches
from downrange.runtime import checkpoint
from downrange.sources.tables import load_table

FEATURE_KINDS = ("coastline", "railway", "highway", "city")
DISTANCE_BANDS_KM = (0, 1, 5, 15, 50)

NEAR_KM = 5.0
CITY_CLEARANCE_KM = 15.0
NEAR_EQUATOR_KM = 3500.0


def nearest_features(
    spark: SparkSession, input_dir: str, site_csv_dir: str | None = None
) -> DataFrame:
    """Find each site's nearest coastline, railway, highway and city point, at any distance."""
    sites = filter_valid_points(launch_sites(spark, input_dir, site_csv_dir))
    nearest = nearest_feature(
        sites, _load_map_features(spark, input_dir), "launch_site", FEATURE_KINDS
    )
    feature_cols = [
        F.col(f"nearest_{name}").alias(f"feature_{name}")
        for name in ("id", "lat", "lon")
    ]
    return nearest.select("launch_site", "kind", *feature_cols, "distance_km")


def features_near_sites(
    spark: SparkSession,
    input_dir: str,
    radius_km: float = 10.0,
    site_csv_dir: str | None = None,
) -> DataFrame:
    """List every map feature, of any kind, within ``radius_km`` of each site."""
    sites = filter_valid_points(launch_sites(spark, input_dir, site_csv_dir))
    pairs = join_within_distance(sites, _load_map_features(spark, input_dir), radius_km)
    return pairs.select("launch_site", "feature_id", "kind", "distance_km")


def site_proximity_flags(
    spark: SparkSession,
    input_dir: str,
    near_km: float = NEAR_KM,
    city_km: float = CITY_CLEARANCE_KM,
    equator_km: float = NEAR_EQUATOR_KM,
    site_csv_dir: str | None = None,
) -> DataFrame:
    """Flag whether each site is near the equator, coast, railway and highway, and clear of cities.

    Thresholds are inclusive. Sites without a valid position are included with null values.
    """
    thresholds = {
        "coastline": near_km,
        "railway": near_km,
        "highway": near_km,
        "city": city_km,
    }
    sites = checkpoint(launch_sites(spark, input_dir, site_csv_dir))
    lat, lon = F.col("lat"), F.col("lon")
    equator_dist = F.when(
        is_valid_point(lat, lon), haversine_distance(lat, lon, F.lit(0.0), lon)
    )
    return proximity_flags(
        sites, _load_map_features(spark, input_dir), "launch_site", thresholds
    ).select(
        "launch_site",
        equator_dist.alias("equator_km"),
        (equator_dist <= equator_km).alias("near_equator"),
        "near_coastline",
        "near_railway",
        "near_highway",
        (~F.col("near_city")).alias("clear_of_cities"),
    )


def success_by_proximity(
    spark: SparkSession, input_dir: str, site_csv_dir: str | None = None
) -> DataFrame:
    """Compute the success rate by feature kind and distance band to a site's nearest feature."""
    sites = filter_valid_points(
        site_summary(load_site_launches(spark, input_dir, site_csv_dir))
    )
    nearest = nearest_feature(
        sites, _load_map_features(spark, input_dir), "launch_site", FEATURE_KINDS
    )
    band = F.greatest(
        *(F.when(F.col("distance_km") >= km, km) for km in DISTANCE_BANDS_KM)
    )
    band_totals = nearest.groupBy("kind", band.alias("band_km")).agg(
        F.count("*").alias("n_sites"),
        F.sum("n_launches").alias("n_launches"),
        F.sum("n_success").alias("n_success"),
    )
    return band_totals.withColumn(
        "success_rate", F.col("n_success") / F.col("n_launches")
    )


def candidate_site_search(
    spark: SparkSession,
    input_dir: str,
    near_km: float = NEAR_KM,
    city_km: float = CITY_CLEARANCE_KM,
) -> DataFrame:
    """Flag coastline points suitable for a new site: near a railway and highway, clear of cities."""
    thresholds = {"railway": near_km, "highway": near_km, "city": city_km}
    kind_filter = F.col("kind").isin("coastline", *thresholds)
    features = checkpoint(_load_map_features(spark, input_dir).filter(kind_filter))
    flagged = proximity_flags(
        _filter_coastline(features), features, "feature_id", thresholds
    ).select(
        "feature_id",
        "near_railway",
        "near_highway",
        (~F.col("near_city")).alias("clear_of_cities"),
    )
    is_suitable = (
        F.col("near_railway") & F.col("near_highway") & F.col("clear_of_cities")
    )
    return flagged.withColumn("suitable", is_suitable)


def approx_nearest_city(
    spark: SparkSession, input_dir: str, tolerance_km: float = 0.1
) -> DataFrame:
    """Find the approximate nearest city for each coastline point.

    Dense city points are downsampled before the search, so the match may be up to ``tolerance_km``
    farther than the true nearest city. ``distance_km`` is the exact distance to the returned city.
    It and ``city_id`` are null only if there are no cities.
    """
    features = _load_map_features(spark, input_dir)
    coast = _filter_coastline(features)
    cities = checkpoint(
        downsample_points(features.filter(F.col("kind") == "city"), tolerance_km)
    )
    nearest = nearest_feature(coast, cities, "feature_id", ["city"])
    matches = nearest.select(
        "feature_id", F.col("nearest_id").alias("city_id"), "distance_km"
    )
    if cities.isEmpty():
        return coast.select("feature_id").unionByName(matches, allowMissingColumns=True)
    return matches


def _load_map_features(spark: SparkSession, input_dir: str) -> DataFrame:
    features = load_table(spark, input_dir, "map_features")
    return filter_valid_points(features.select("feature_id", "kind", "lat", "lon"))


def _filter_coastline(features: DataFrame) -> DataFrame:
    return features.filter(F.col("kind") == "coastline").drop("kind")
