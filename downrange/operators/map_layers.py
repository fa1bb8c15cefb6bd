"""Build map data: site positions, marker clusters and GeoJSON layers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.functions import geojson
from downrange.functions.geo import format_distance_label, is_valid_point
from downrange.operators.grouping import first_non_missing, success_counts
from downrange.operators.proximity import filter_valid_points


def site_summary(launches: DataFrame) -> DataFrame:
    """Return one row per non-null launch site with its position, launch count and success count.

    The position is the first non-missing latitude and longitude, each chosen independently.
    """
    position = [first_non_missing(launches, name, "row_id") for name in ("lat", "lon")]
    sites = launches.dropna(subset="launch_site").groupBy("launch_site")
    return sites.agg(*position, *success_counts("class"))


def marker_counts(label: str = "class") -> list[Column]:
    """Return the ``n_green`` (rows with label 1) and ``n_red`` (all other rows) aggregates."""
    is_green = F.col(label).eqNullSafe(1)
    return [F.count_if(is_green).alias("n_green"), F.count_if(~is_green).alias("n_red")]


def cluster_points(
    df: DataFrame, *aggs: Column, label: str = "class", cell_deg: float | None = None
) -> DataFrame:
    """Count the markers at each valid point, or in each grid cell ``cell_deg`` degrees wide."""
    if cell_deg is None:
        keys = [F.col("lat"), F.col("lon")]
    else:
        axes = {"cell_x": F.col("lon"), "cell_y": F.col("lat")}
        keys = [
            F.floor(axis / cell_deg).cast("int").alias(name)
            for name, axis in axes.items()
        ]
    clusters = filter_valid_points(df).groupBy(keys)
    return clusters.agg(F.count("*").alias("n_markers"), *marker_counts(label), *aggs)


def cluster_zoom_levels(df: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Cluster markers on a grid of 360 / 2^zoom degrees for each zoom, with their mean position.

    Markers are aggregated once on the finest grid, then rolled up to the coarser levels.
    """
    max_zoom = max(zooms)
    sums = [F.sum(name).alias(name) for name in ("lat", "lon")]
    cells = cluster_points(df, *sums, cell_deg=360 / 2**max_zoom)
    rollup_keys = [
        F.expr(f"shiftright({name}, {max_zoom} - zoom)").alias(name)
        for name in ("cell_x", "cell_y")
    ]
    return (
        cells.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy("zoom", *rollup_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_green", "n_red")),
            *(
                (F.sum(name) / F.sum("n_markers")).alias(f"mean_{name}")
                for name in ("lat", "lon")
            ),
        )
    )


def point_layer(df: DataFrame, properties: Mapping[str, Column]) -> DataFrame:
    """Add a ``geojson`` Point feature from ``lat`` and ``lon``, null for invalid coordinates."""
    lat, lon = F.col("lat"), F.col("lon")
    feature = geojson.feature(geojson.make_point(lat, lon), properties)
    return df.withColumn("geojson", F.when(is_valid_point(lat, lon), feature))


def distance_layer(pairs: DataFrame, properties: Mapping[str, Column]) -> DataFrame:
    """Add a distance ``label`` and a ``geojson`` LineString to each ``nearest_feature`` result."""
    line = geojson.make_line_string(
        *map(F.col, ("lat", "lon", "nearest_lat", "nearest_lon"))
    )
    feature = geojson.feature(line, {**properties, "label": F.col("label")})
    labelled = pairs.withColumn("label", format_distance_label(F.col("distance_km")))
    return labelled.withColumn("geojson", feature)
