"""Reports on launch site positions, success rates and coordinate quality.

If ``site_csv_dir`` is set, launches are read from the CSV files in that directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.geo import haversine_distance, is_valid_point
from downrange.operators.deliveries import parse_site_records
from downrange.operators.grouping import first_per_group, success_rate
from downrange.operators.joins import skew_aware_join
from downrange.operators.map_layers import site_summary
from downrange.operators.ordering import head_rows, rank_descending, renumber, tail_rows
from downrange.operators.proximity import cluster_by_distance, filter_valid_points
from downrange.runtime import checkpoint
from downrange.sources.csv_text import scan_csv_parts
from downrange.sources.tables import SchemaError, get_declared_schema, load_table

# The radius of a site's circle on the map.
SITE_RADIUS_M = 1000


def load_site_launches(
    spark: SparkSession, input_dir: str, site_csv_dir: str | None = None
) -> DataFrame:
    """Load ``site_launches`` or the site CSV files. Malformed CSV records have null values."""
    if not site_csv_dir:
        return load_table(spark, input_dir, "site_launches")
    records = parse_site_records(scan_csv_parts(spark, site_csv_dir).drop("file_id"))
    launches = renumber(records, ["path", "record_no"], "row_id")
    if incomplete_row := launches.filter(F.col("status") == "missing_column").first():
        raise SchemaError(f"{incomplete_row.path} lacks one of the site columns")
    return launches.select(get_declared_schema("site_launches").names)


def site_launches_head_tail(
    spark: SparkSession,
    input_dir: str,
    n_head: int = 5,
    n_tail: int = 10,
    site_csv_dir: str | None = None,
) -> DataFrame:
    """Return the first ``n_head`` and last ``n_tail`` site launches with 1-based row positions."""
    launches = load_site_launches(spark, input_dir, site_csv_dir)
    n_rows = launches.count()

    def build_preview(side: str, df: DataFrame, offset: int) -> DataFrame:
        row = F.struct("row_id", "launch_site", "lat", "lon", "class")
        collected = df.agg(F.sort_array(F.collect_list(row)).alias("rows"))
        position = F.col("index") + F.lit(offset + 1).cast("bigint")
        return collected.select(F.posexplode("rows").alias("index", "row")).select(
            F.lit(side).alias("side"), position.alias("position"), "row.*"
        )

    head = build_preview("head", head_rows(launches, "row_id", n_head), 0)
    tail = build_preview(
        "tail", tail_rows(launches, "row_id", n_tail), max(n_rows - n_tail, 0)
    )
    return head.union(tail)


def launch_sites(
    spark: SparkSession, input_dir: str, site_csv_dir: str | None = None
) -> DataFrame:
    """Return each site's first non-missing latitude and longitude, selected independently."""
    launches = load_site_launches(spark, input_dir, site_csv_dir)
    return _get_site_positions(launches)


def site_success_rates(
    spark: SparkSession, input_dir: str, site_csv_dir: str | None = None
) -> DataFrame:
    """Rank the sites by success rate; ties share a rank."""
    launches = load_site_launches(spark, input_dir, site_csv_dir)
    rates = success_rate(launches, ["launch_site"], "class")
    return rank_descending(rates, "success_rate", "launch_site", "rank")


def site_position_drift(
    spark: SparkSession,
    input_dir: str,
    tolerance_km: float = 1.0,
    site_csv_dir: str | None = None,
) -> DataFrame:
    """Compute each launch's distance from its site's position to detect incorrect coordinates."""
    launches = load_site_launches(spark, input_dir, site_csv_dir).drop("class")
    sites = filter_valid_points(_get_site_positions(launches)).toDF(
        "launch_site", "site_lat", "site_lon"
    )
    lat, lon = F.col("lat"), F.col("lon")
    distance = haversine_distance(lat, lon, F.col("site_lat"), F.col("site_lon"))
    distances = skew_aware_join(launches, sites, "launch_site", "left").select(
        "row_id",
        "launch_site",
        F.when(is_valid_point(lat, lon), distance).alias("distance_km"),
    )
    return distances.withColumn("misplaced", F.col("distance_km") > tolerance_km)


def site_position_faults(
    spark: SparkSession,
    input_dir: str,
    tolerance_km: float = 1.0,
    site_csv_dir: str | None = None,
) -> DataFrame:
    """Validate each site's position against the mode of its launches' valid coordinates.

    Positions come from the first row, so one bad row can misplace a site on every map. ``fault``
    is null if the position is within ``tolerance_km`` of the mode. Otherwise it is one of
    'no_valid_point', 'swapped', 'sign_flipped', 'zero', 'out_of_range' or 'elsewhere'.
    """
    launches = load_site_launches(spark, input_dir, site_csv_dir)
    by_point = filter_valid_points(launches).groupBy("launch_site", "lat", "lon")
    counts = by_point.agg(
        F.count("*").alias("n_usual"), F.min("row_id").alias("first_row")
    )
    mode = F.max_by(
        F.struct("lat", "lon", "n_usual"), F.struct("n_usual", -F.col("first_row"))
    )
    site_modes = counts.groupBy("launch_site").agg(mode.alias("usual"))

    def is_near_mode(point_lat: Column, point_lon: Column) -> Column:
        distance = haversine_distance(
            point_lat, point_lon, F.col("usual.lat"), F.col("usual.lon")
        )
        return is_valid_point(point_lat, point_lon) & (distance <= tolerance_km)

    lat, lon = F.col("lat"), F.col("lon")
    fault = (
        F.when(F.col("usual").isNull(), "no_valid_point")
        .when(is_near_mode(lat, lon), None)
        .when(is_near_mode(lon, lat), "swapped")
        .when(
            is_near_mode(-lat, lon)
            | is_near_mode(lat, -lon)
            | is_near_mode(-lat, -lon),
            "sign_flipped",
        )
        .when((lat == 0) & (lon == 0), "zero")
        .when(~is_valid_point(lat, lon), "out_of_range")
        .otherwise("elsewhere")
    )
    sites = _get_site_positions(launches)
    return sites.join(site_modes, "launch_site", "left").select(
        *sites.columns,
        F.col("usual.lat").alias("usual_lat"),
        F.col("usual.lon").alias("usual_lon"),
        F.zeroifnull("usual.n_usual").alias("n_usual"),
        fault.alias("fault"),
    )


def site_complexes(
    spark: SparkSession,
    input_dir: str,
    radius_m: int = SITE_RADIUS_M,
    site_csv_dir: str | None = None,
) -> DataFrame:
    """Group sites into launch complexes: connected components of sites whose map circles intersect.

    Returns each site with its complex's name (the alphabetically first site name), size and
    success rate. A site without a valid position forms a single-site complex.
    """
    sites = checkpoint(site_summary(load_site_launches(spark, input_dir, site_csv_dir)))
    clustered = cluster_by_distance(
        filter_valid_points(sites), "launch_site", link_km=2 * radius_m / 1000
    )
    invalid_sites = sites.filter(
        ~is_valid_point(F.col("lat"), F.col("lon"))
    ).withColumn("group", F.concat(F.lit("site "), "launch_site"))
    members = checkpoint(clustered.unionByName(invalid_sites))
    complexes = members.groupBy("group").agg(
        F.min("launch_site").alias("complex_name"),
        F.count("*").alias("n_sites"),
        F.sum("n_launches").alias("n_launches"),
        (F.sum("n_success") / F.sum("n_launches")).alias("success_rate"),
    )
    return skew_aware_join(
        members.select("launch_site", "group"), complexes, "group"
    ).drop("group")


def _get_site_positions(launches: DataFrame) -> DataFrame:
    return first_per_group(launches, ["launch_site"], "row_id", ["lat", "lon"])
