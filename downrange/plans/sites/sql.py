"""The site jobs' results stated in DuckDB SQL over the input tables, for tests to compare with.

Distances are measured between all pairs here, which is what the jobs themselves avoid.
"""

_IS_VALID_POINT = (
    "isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180"
)
_FEATURE_KINDS = "('coastline', 'railway', 'highway', 'city')"
_COLOR = "CASE WHEN class = 1 THEN 'green' ELSE 'red' END"

_MARKER_COUNTS = """
    count(*) FILTER (class = 1) AS n_green, count(*) FILTER (class IS DISTINCT FROM 1) AS n_red
"""

# The distance from point a to point b.
_DISTANCE_KM = """
    2 * 6373 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )))
"""

SITE_SUMMARY = """
    SELECT launch_site, arg_min(lat, row_id) FILTER (NOT isnan(lat)) AS lat,
        arg_min(lon, row_id) FILTER (NOT isnan(lon)) AS lon,
        count(*) AS n_launches, count(*) FILTER (class = 1) AS n_success
    FROM site_launches WHERE launch_site IS NOT NULL GROUP BY launch_site
"""

_SITES = f"(FROM ({SITE_SUMMARY}) WHERE {_IS_VALID_POINT})"
_FEATURES = f"(FROM map_features WHERE {_IS_VALID_POINT})"
_MARKERS = f"(FROM site_launches WHERE {_IS_VALID_POINT})"


def _has_nearby_feature_sql(kind: str, limit_km: float) -> str:
    return f"EXISTS (FROM {_FEATURES} b WHERE b.kind = '{kind}' AND {_DISTANCE_KM} <= {limit_km})"


HEAD_AND_TAIL = """
    WITH numbered AS (SELECT row_number() OVER (ORDER BY row_id) AS position, * FROM site_launches)
    SELECT 'head' AS side, * FROM numbered WHERE position <= 5
    UNION ALL
    SELECT 'tail', * FROM numbered WHERE position > (SELECT count(*) - 10 FROM numbered)
"""

LAUNCH_SITES = f"SELECT launch_site, lat, lon FROM ({SITE_SUMMARY})"

SITE_SUCCESS_RATES = f"""
    SELECT launch_site, n_launches, n_success, n_launches - n_success AS n_failure,
        n_success / n_launches AS success_rate, rank() OVER (ORDER BY success_rate DESC) AS rank
    FROM ({SITE_SUMMARY})
"""

SITE_POSITION_DRIFT = f"""
    SELECT row_id, launch_site, distance_km, distance_km > 1 AS misplaced
    FROM site_launches LEFT JOIN (
        SELECT row_id, {_DISTANCE_KM} AS distance_km FROM {_MARKERS} a JOIN {_SITES} b USING (launch_site)
    ) USING (row_id)
"""

SITE_COMPLEXES = f"""
    WITH RECURSIVE links AS (
        SELECT a.launch_site AS here, b.launch_site AS there
        FROM {_SITES} a JOIN {_SITES} b ON {_DISTANCE_KM} <= 2
    ),
    reachable (launch_site, here) AS (
        SELECT launch_site, launch_site FROM ({SITE_SUMMARY})
        UNION SELECT launch_site, there FROM reachable JOIN links USING (here)
    )
    SELECT r.launch_site, min(here) AS complex_name, count(*) AS n_sites,
        sum(s.n_launches)::BIGINT AS n_launches, sum(n_success) / sum(s.n_launches) AS success_rate
    FROM reachable r JOIN ({SITE_SUMMARY}) s ON s.launch_site = r.here GROUP BY r.launch_site
"""

NEAREST_FEATURES = f"""
    SELECT launch_site, kind, n.id AS feature_id, n.lat AS feature_lat, n.lon AS feature_lon,
        n.km AS distance_km
    FROM (
        SELECT launch_site, kind,
            min({{tie: round({_DISTANCE_KM}, 9), id: feature_id, lat: b.lat, lon: b.lon, km: {_DISTANCE_KM}}}) AS n
        FROM {_SITES} a JOIN {_FEATURES} b ON b.kind IN {_FEATURE_KINDS} GROUP BY launch_site, kind
    )
"""

FEATURES_NEAR_SITES = f"""
    SELECT launch_site, feature_id, kind, {_DISTANCE_KM} AS distance_km
    FROM {_SITES} a JOIN {_FEATURES} b ON {_DISTANCE_KM} <= 10
"""

SITE_PROXIMITY_FLAGS = f"""
    FROM (SELECT launch_site FROM ({SITE_SUMMARY})) LEFT JOIN (
        SELECT launch_site, 6373 * radians(abs(lat)) AS equator_km,
            equator_km <= 3500 AS near_equator, {_has_nearby_feature_sql("coastline", 5)} AS near_coastline,
            {_has_nearby_feature_sql("railway", 5)} AS near_railway, {_has_nearby_feature_sql("highway", 5)} AS near_highway,
            NOT {_has_nearby_feature_sql("city", 15)} AS clear_of_cities
        FROM {_SITES} a
    ) USING (launch_site)
"""

SUCCESS_BY_PROXIMITY = f"""
    SELECT kind, list_max([km FOR km IN [0, 1, 5, 15, 50] IF km <= distance_km]) AS band_km,
        count(*) AS n_sites, sum(s.n_launches)::BIGINT AS n_launches,
        sum(s.n_success)::BIGINT AS n_success, sum(s.n_success) / sum(s.n_launches) AS success_rate
    FROM ({NEAREST_FEATURES}) JOIN ({SITE_SUMMARY}) s USING (launch_site) GROUP BY 1, 2
"""

CANDIDATE_SITES = f"""
    SELECT *, near_railway AND near_highway AND clear_of_cities AS suitable
    FROM (
        SELECT feature_id, {_has_nearby_feature_sql("railway", 5)} AS near_railway,
            {_has_nearby_feature_sql("highway", 5)} AS near_highway,
            NOT {_has_nearby_feature_sql("city", 15)} AS clear_of_cities
        FROM {_FEATURES} a WHERE kind = 'coastline'
    )
"""

COAST_TO_CITY_DISTANCES = f"""
    SELECT a.feature_id, b.feature_id AS city_id, {_DISTANCE_KM} AS distance_km
    FROM {_FEATURES} a JOIN {_FEATURES} b ON a.kind = 'coastline' AND b.kind = 'city'
"""

SITE_MAP_LAYERS = f"""
    SELECT 'site' AS layer, launch_site, 'circle' AS item, lat, lon, NULL::DOUBLE AS end_lat,
        NULL::DOUBLE AS end_lon, '#000000' AS color, 1000 AS radius_m, launch_site AS label
    FROM {_SITES}
    UNION ALL
    SELECT 'launch', launch_site, row_id::TEXT, lat, lon, NULL, NULL, {_COLOR}, NULL, NULL
    FROM {_MARKERS}
    UNION ALL
    SELECT 'line', launch_site, kind, lat, lon, feature_lat, feature_lon, NULL, NULL,
        printf('%10.2f KM', distance_km)
    FROM ({NEAREST_FEATURES}) JOIN {_SITES} USING (launch_site)
"""

MARKER_CLUSTERS = f"""
    SELECT lat + 0.0 AS lat, lon + 0.0 AS lon, count(*) AS n_markers, {_MARKER_COUNTS},
        count(DISTINCT launch_site) AS n_sites
    FROM {_MARKERS} GROUP BY 1, 2
"""

MARKER_GRID_LEVELS = f"""
    SELECT zoom, floor(lon / (360 / 2 ^ zoom))::INT AS cell_x,
        floor(lat / (360 / 2 ^ zoom))::INT AS cell_y, {_MARKER_COUNTS},
        avg(lat) AS mean_lat, avg(lon) AS mean_lon
    FROM (SELECT *, unnest([5, 6, 7, 8, 9, 10]) AS zoom FROM {_MARKERS}) GROUP BY ALL
"""
