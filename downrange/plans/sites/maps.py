"""Build the launch map's layers and marker clusters in renderer-independent formats."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from downrange.functions.geo import is_valid_point
from downrange.functions.outcomes import class_color
from downrange.operators.map_layers import (
    cluster_points,
    cluster_zoom_levels,
    distance_layer,
    point_layer,
    site_summary,
)
from downrange.operators.proximity import nearest_feature, filter_valid_points
from downrange.operators.shaping import conform_columns
from downrange.plans.sites.positions import SITE_RADIUS_M, load_site_launches
from downrange.plans.sites.surroundings import FEATURE_KINDS
from downrange.runtime import checkpoint, checkpoint_as_table, resolve_output_dir
from downrange.sources.files import write_lines
from downrange.sources.outputs import new_version, write_report
from downrange.sources.tables import load_table

SITE_COLOR = "#000000"

_MAP_OBJECT_COLUMNS = {
    "layer": "string",
    "launch_site": "string",
    "item": "string",
    "lat": "double",
    "lon": "double",
    "end_lat": "double",
    "end_lon": "double",
    "color": "string",
    "radius_m": "int",
    "label": "string",
}


def site_map_layers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site_csv_dir: str | None = None,
) -> DataFrame:
    """Build the map layers: site circles, launch markers and lines to the nearest features.

    Writes newline-delimited GeoJSON to ``map_layers``, partitioned by layer, and the counts of
    points with invalid coordinates to ``points_left_out``. If ``site_csv_dir`` is set, launches
    are read from its CSV files instead of the ``site_launches`` table.
    """
    raw_features = load_table(spark, input_dir, "map_features")
    observation = Observation()
    observed = raw_features.observe(
        observation, F.count_if(_is_invalid_point()).alias("map_features")
    )
    features = checkpoint_as_table(
        filter_valid_points(observed).select("feature_id", "kind", "lat", "lon")
    )
    launches = load_site_launches(spark, input_dir, site_csv_dir)
    all_sites = checkpoint(site_summary(launches).select("launch_site", "lat", "lon"))
    sites = filter_valid_points(all_sites)
    nearest = nearest_feature(sites, features, "launch_site", FEATURE_KINDS)

    layers = {
        "site": _build_site_circles(sites),
        "launch": _build_launch_markers(filter_valid_points(launches)),
        "line": _build_distance_lines(checkpoint(nearest)),
    }
    objects = reduce(
        DataFrame.union, (_to_map_objects(df, name) for name, df in layers.items())
    )

    output_root = resolve_output_dir(spark, output_dir)
    write_lines(objects, f"{output_root}/map_layers", "geojson", folders_by=["layer"])
    invalid_counts = (
        _count_invalid_points({"sites": all_sites, "launches": launches})
        | observation.get
    )
    write_report(spark, f"{output_root}/points_left_out", invalid_counts)
    return objects.drop("geojson")


def launch_marker_geojson(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a green or red marker per launch and write those with a valid point to ``markers``."""
    launches = load_table(spark, input_dir, "site_launches")
    colored = launches.withColumn("marker_color", class_color(F.col("class")))
    markers = point_layer(
        colored, {"label": F.col("launch_site"), "color": F.col("marker_color")}
    )
    write_lines(markers, f"{resolve_output_dir(spark, output_dir)}/markers", "geojson")
    return markers.select("row_id", "marker_color", "geojson")


def marker_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster markers with identical coordinates, counting markers by colour and distinct sites."""
    launches = load_table(spark, input_dir, "site_launches")
    return cluster_points(launches, F.count_distinct("launch_site").alias("n_sites"))


def marker_grid_levels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_zoom: int = 5,
    max_zoom: int = 10,
) -> DataFrame:
    """Cluster markers at each zoom level and write them to ``marker_grid``, partitioned by zoom."""
    launches = load_table(spark, input_dir, "site_launches")
    levels = checkpoint(cluster_zoom_levels(launches, range(min_zoom, max_zoom + 1)))
    with new_version(
        spark, f"{resolve_output_dir(spark, output_dir)}/marker_grid"
    ) as version_dir:
        levels.write.partitionBy("zoom").parquet(version_dir)
    return levels


def _build_site_circles(sites: DataFrame) -> DataFrame:
    properties = {
        "label": F.col("launch_site"),
        "color": F.lit(SITE_COLOR),
        "radius_m": F.lit(SITE_RADIUS_M),
    }
    return point_layer(sites, properties).withColumns(
        {**properties, "item": F.lit("circle")}
    )


def _build_launch_markers(launches: DataFrame) -> DataFrame:
    markers = launches.withColumns(
        {"item": F.col("row_id").cast("string"), "color": class_color(F.col("class"))}
    )
    return point_layer(
        markers, {name: F.col(name) for name in ("row_id", "launch_site", "color")}
    )


def _build_distance_lines(nearest: DataFrame) -> DataFrame:
    lines = distance_layer(
        nearest, {name: F.col(name) for name in ("launch_site", "kind")}
    )
    return lines.withColumnsRenamed(
        {"kind": "item", "nearest_lat": "end_lat", "nearest_lon": "end_lon"}
    )


def _to_map_objects(df: DataFrame, layer: str) -> DataFrame:
    conformed = conform_columns(
        df.withColumn("layer", F.lit(layer)), [], _MAP_OBJECT_COLUMNS
    )
    return conformed.select(*_MAP_OBJECT_COLUMNS, "geojson")


def _is_invalid_point() -> Column:
    return ~is_valid_point(F.col("lat"), F.col("lon"))


def _count_invalid_points(inputs: dict[str, DataFrame]) -> dict[str, int]:
    is_invalid = _is_invalid_point()
    tagged = (
        df.filter(is_invalid).select(F.lit(name).alias("input"))
        for name, df in inputs.items()
    )
    counts = reduce(DataFrame.union, tagged).groupBy("input").count().collect()
    return dict.fromkeys(inputs, 0) | dict(counts)
