"""Expressions that build GeoJSON (RFC 7946), which puts longitude first."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_point(lat: Column, lon: Column) -> Column:
    """Build a Point geometry."""
    return _make_geometry("Point", F.array(lon, lat))


def make_line_string(
    lat: Column, lon: Column, end_lat: Column, end_lon: Column
) -> Column:
    """Build a LineString geometry between two points."""
    return _make_geometry(
        "LineString", F.array(F.array(lon, lat), F.array(end_lon, end_lat))
    )


def feature(geometry: Column, properties: Mapping[str, Column]) -> Column:
    """Serialize a Feature as single-line JSON, writing missing properties as explicit nulls."""
    feature_struct = F.struct(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct(*(value.alias(name) for name, value in properties.items())).alias(
            "properties"
        ),
    )
    return F.to_json(feature_struct, {"ignoreNullFields": "false"})


def _make_geometry(geometry_type: str, coordinates: Column) -> Column:
    return F.struct(
        F.lit(geometry_type).alias("type"), coordinates.alias("coordinates")
    )
