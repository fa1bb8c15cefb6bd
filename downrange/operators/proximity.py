"""Geospatial distance joins. Inputs must have valid coordinates in ``lat`` and ``lon``.

Points are converted to 3D Cartesian coordinates, where chord length increases monotonically with
great-circle distance and neither the antimeridian nor the poles need special handling.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.functions.geo import (
    to_cartesian_km,
    chord_length_km,
    haversine_distance,
    is_valid_point,
)
from downrange.operators.components import connected_components
from downrange.operators.joins import skew_aware_join, lookup_join
from downrange.operators.neighbors import nearest_neighbors
from downrange.runtime import checkpoint, checkpoint_as_table, spread

# Pad the search radius by 1 mm so floating-point error never drops a pair on the boundary.
_MARGIN_KM = 1e-6

# A task compares every site with every feature in its split of a voxel, so keep both sides small.
_POINTS_PER_SPLIT = 5_000

_VOXEL_COLUMNS = ("cube_x", "cube_y", "cube_z")


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Keep rows whose ``lat`` and ``lon`` are non-null and in range."""
    return df.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def join_within_distance(
    sites: DataFrame, features: DataFrame, radius_km: float
) -> DataFrame:
    """Join each site to every feature within ``radius_km``, adding ``distance_km``.

    Runs as an equi-join on a voxel grid: a feature is in one voxel, and a site's search radius
    overlaps at most eight. Skewed voxels are split. ``lat`` and ``lon`` come from the feature.
    """
    search_radius = chord_length_km(radius_km) + _MARGIN_KM
    voxel_size = 2 * search_radius
    for name, coord in zip(_VOXEL_COLUMNS, _cartesian_position()):
        voxel_range = F.sequence(
            F.floor((coord - search_radius) / voxel_size),
            F.floor((coord + search_radius) / voxel_size),
        )
        sites = sites.withColumn(name, F.explode(voxel_range))
    sites = sites.withColumn("_cube", F.struct(*_VOXEL_COLUMNS)).drop(*_VOXEL_COLUMNS)
    pairs = skew_aware_join(
        spread(features).withColumn("_cube", _voxel_index(voxel_size)),
        sites.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"}),
        "_cube",
        right_repeats=True,
        rows_per_split=_POINTS_PER_SPLIT,
    )
    distance = haversine_distance(*map(F.col, ("site_lat", "site_lon", "lat", "lon")))
    with_distance = pairs.drop("_cube").withColumn("distance_km", distance)
    return with_distance.filter(F.col("distance_km") <= radius_km)


def nearest_feature(
    sites: DataFrame,
    features: DataFrame,
    key: str,
    kinds: Sequence[str],
    limit_km: float = math.inf,
) -> DataFrame:
    """Find the nearest feature of each kind for every site, identified by ``key``.

    Adds ``kind``, ``nearest_id``, ``nearest_lat``, ``nearest_lon`` and ``distance_km``. Ties go to
    the lowest ``feature_id``. A kind with no feature within ``limit_km`` produces no row.
    """
    kinds_array = F.lit(list(kinds))
    candidates = features.filter(F.col("kind").isin(list(kinds))).select(
        F.col("feature_id").alias("id"),
        "lat",
        "lon",
        (F.array_position(kinds_array, F.col("kind")) - 1).alias("_kind"),
        F.array(_cartesian_position()).alias("point"),
    )
    queries = sites.select(
        "*", F.posexplode(kinds_array).alias("_kind", "kind")
    ).withColumns(
        {"id": F.struct(key, "_kind"), "point": F.array(_cartesian_position())}
    )
    search_radius = chord_length_km(limit_km) + _MARGIN_KM
    nearest = nearest_neighbors(
        queries, candidates, k=1, max_distance=search_radius, same=["_kind"]
    )
    return nearest.select(
        *sites.columns,
        "kind",
        *(
            F.col("neighbor")[name].alias(f"nearest_{name}")
            for name in ("id", "lat", "lon")
        ),
        _distance_to_neighbor().alias("distance_km"),
    ).filter(F.col("distance_km") <= limit_km)


def proximity_flags(
    sites: DataFrame, features: DataFrame, key: str, limits_km: Mapping[str, float]
) -> DataFrame:
    """Add a ``near_<kind>`` flag per kind, true if a feature of that kind is within its limit.

    The flags are null for sites with invalid coordinates. Only the nearest feature of each kind
    is checked, so the cost does not grow with the number of features within the limits.
    """
    valid_sites = filter_valid_points(sites.select(key, "lat", "lon"))
    nearest = nearest_feature(
        valid_sites, features, key, list(limits_km), max(limits_km.values())
    )
    flag_exprs = [
        F.bool_or((F.col("kind") == kind) & (F.col("distance_km") <= limit)).alias(
            f"near_{kind}"
        )
        for kind, limit in limits_km.items()
    ]
    flags = nearest.groupBy(key).agg(*flag_exprs)
    default_flag = F.when(is_valid_point(F.col("lat"), F.col("lon")), False)
    return sites.join(flags, key, "left").withColumns(
        {name: F.coalesce(name, default_flag) for name in flags.columns[1:]}
    )


def downsample_points(features: DataFrame, tolerance_km: float) -> DataFrame:
    """Keep one feature per kind and voxel, within ``tolerance_km`` of every feature it replaces."""
    by_voxel = features.groupBy("kind", _voxel_index(_voxel_side_km(tolerance_km)))
    representatives = by_voxel.agg(
        F.min(F.struct("feature_id", "lat", "lon")).alias("kept")
    )
    return representatives.select("kind", "kept.*")


def cluster_by_distance(points: DataFrame, key: str, link_km: float) -> DataFrame:
    """Run single-linkage clustering with threshold ``link_km``, adding the cluster ID as ``group``.

    All points in a voxel are within ``link_km`` of each other, so only voxels need connecting. Two
    nearby voxels share an edge if a point in one has its nearest neighbour in the other within the
    threshold. The cost therefore scales with the number of points, not pairs, even in dense areas.
    """
    voxelized = checkpoint(
        points.withColumn("_cube", _voxel_index(_voxel_side_km(link_km)))
    )
    positions = voxelized.select(
        key, "lat", "lon", "_cube", F.array(_cartesian_position()).alias("point")
    )
    queries = skew_aware_join(
        positions, _pair_nearby_voxels(voxelized), "_cube"
    ).select(
        F.struct(key, "_other").alias("id"), "lat", "lon", "_cube", "_other.*", "point"
    )
    candidates = positions.select(
        F.col(key).alias("id"), "lat", "lon", "_cube.*", "point"
    )
    search_radius = chord_length_km(link_km) + _MARGIN_KM
    nearest = nearest_neighbors(
        queries, candidates, k=1, max_distance=search_radius, same=_VOXEL_COLUMNS
    )
    edges = nearest.filter(_distance_to_neighbor() <= link_km).select(
        _voxel_key(F.col("_cube")).alias("a"), _voxel_key(F.col("id._other")).alias("b")
    )

    keyed = voxelized.withColumn("_cube", _voxel_key(F.col("_cube")))
    clustered = lookup_join(
        keyed, connected_components(edges), "_cube", {"component": "group"}
    )
    return clustered.select(
        *points.columns, F.coalesce("group", "_cube").alias("group")
    )


def _pair_nearby_voxels(voxelized: DataFrame) -> DataFrame:
    """Return pairs of occupied voxels that may be within link distance (``_cube < _other``)."""
    voxels = voxelized.select("_cube").distinct()
    # The link distance equals the voxel diagonal, which is shorter than two side lengths.
    pairs = voxels
    for name in _VOXEL_COLUMNS:
        axis_index = F.col("_cube")[name]
        pairs = pairs.withColumn(
            name, F.explode(F.sequence(axis_index - 2, axis_index + 2))
        )
    pairs = pairs.select("_cube", F.struct(*_VOXEL_COLUMNS).alias("_other"))
    ordered_pairs = pairs.filter(F.col("_other") > F.col("_cube"))
    return checkpoint_as_table(
        ordered_pairs.join(voxels.toDF("_other"), "_other", "left_semi")
    )


def _cartesian_position() -> list[Column]:
    return to_cartesian_km(F.col("lat"), F.col("lon"))


def _voxel_index(voxel_size: float) -> Column:
    return F.struct(
        [
            F.floor(coord / voxel_size).alias(name)
            for name, coord in zip(_VOXEL_COLUMNS, _cartesian_position())
        ]
    )


def _voxel_key(voxel: Column) -> Column:
    return F.concat_ws(" ", *(voxel[name] for name in _VOXEL_COLUMNS))


def _voxel_side_km(distance_km: float) -> float:
    """Return the side length of a voxel in which any two points are within ``distance_km``."""
    return (chord_length_km(distance_km) - _MARGIN_KM) / math.sqrt(3)


def _distance_to_neighbor() -> Column:
    return haversine_distance(
        *map(F.col, ("lat", "lon", "neighbor.lat", "neighbor.lon"))
    )
