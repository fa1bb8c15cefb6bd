import json
import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from downrange.plans.sites import deliveries, maps, positions, sql, surroundings
from downrange.sources.outputs import (
    StoredTable,
    get_latest_version_path,
    read_document,
)
from downrange.sources.tables import SchemaError
from tests.support import handmade, written
from tests.support.compare import assert_matches_sql, assert_same_rows, records, run_sql

REFERENCE_QUERIES = {
    positions.site_launches_head_tail: sql.HEAD_AND_TAIL,
    positions.launch_sites: sql.LAUNCH_SITES,
    positions.site_success_rates: sql.SITE_SUCCESS_RATES,
    positions.site_position_drift: sql.SITE_POSITION_DRIFT,
    positions.site_complexes: sql.SITE_COMPLEXES,
    maps.site_map_layers: sql.SITE_MAP_LAYERS,
    maps.marker_clusters: sql.MARKER_CLUSTERS,
    maps.marker_grid_levels: sql.MARKER_GRID_LEVELS,
    surroundings.nearest_features: sql.NEAREST_FEATURES,
    surroundings.features_near_sites: sql.FEATURES_NEAR_SITES,
    surroundings.site_proximity_flags: sql.SITE_PROXIMITY_FLAGS,
    surroundings.success_by_proximity: sql.SUCCESS_BY_PROXIMITY,
    surroundings.candidate_site_search: sql.CANDIDATE_SITES,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_QUERIES[job])


@pytest.mark.parametrize(
    "job", [positions.site_position_drift, surroundings.features_near_sites]
)
def test_matches_sql_without_broadcast_join(spark, handmade_dir, no_broadcast, job):
    assert_matches_sql(job(spark, handmade_dir), handmade_dir, REFERENCE_QUERIES[job])


def test_single_site_with_single_map_feature(spark, tmp_path):
    handmade.write_table(tmp_path, "site_launches", [(4, "Lone", 1.0, 2.0, 1)])
    handmade.write_table(
        tmp_path, "map_features", [(1, "coastline", None, -1.0, -178.0)]
    )
    input_dir = str(tmp_path)
    for job in (
        positions.site_launches_head_tail,
        positions.site_complexes,
        surroundings.nearest_features,
        surroundings.candidate_site_search,
    ):
        assert_matches_sql(job(spark, input_dir), input_dir, REFERENCE_QUERIES[job])
    assert_same_rows(
        surroundings.approx_nearest_city(spark, input_dir), [(1, None, None)]
    )


def test_first_row_fault_is_classified_against_most_common_position(spark, tmp_path):
    first_points = {
        None: (10.001, 120.0),
        "swapped": (120.0, 10.0),
        "sign_flipped": (10.0, -120.0),
        "zero": (0.0, 0.0),
        "out_of_range": (10.0, 480.0),
        "elsewhere": (11.0, 120.0),
    }
    points = [(str(fault), *coords) for fault, coords in first_points.items()]
    points += [(str(fault), 10.0, 120.0) for fault in first_points] * 2
    points += [("lost", None, 5.0), (None, 1.0, 1.0)]
    points += [("both", -1.0, -2.0), *[("both", 1.0, 2.0)] * 2]
    handmade.write_table(
        tmp_path, "site_launches", [(i, *point, 1) for i, point in enumerate(points)]
    )

    expected = [
        (str(fault), *coords, 10.0, 120.0, 2, fault)
        for fault, coords in first_points.items()
    ]
    expected.append(("lost", None, 5.0, None, None, 0, "no_valid_point"))
    expected.append(("both", -1.0, -2.0, 1.0, 2.0, 2, "sign_flipped"))
    assert_same_rows(positions.site_position_faults(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("tolerance_km", [0.1, 20.0])
def test_nearest_city_is_within_tolerance(spark, data_dir, tolerance_km):
    distances = defaultdict(dict)
    for pair in run_sql(data_dir, sql.COAST_TO_CITY_DISTANCES):
        distances[pair["feature_id"]][pair["city_id"]] = pair["distance_km"]
    results = surroundings.approx_nearest_city(spark, data_dir, tolerance_km).collect()
    assert sorted(row.feature_id for row in results) == sorted(distances)
    for coast_id, city_id, distance_km in results:
        assert distance_km == pytest.approx(distances[coast_id][city_id])
        assert distance_km <= min(distances[coast_id].values()) + tolerance_km


def test_markers_are_geojson_features(spark, data_dir, tmp_path):
    markers_df = maps.launch_marker_geojson(spark, data_dir, str(tmp_path))
    markers = {marker.row_id: marker for marker in markers_df.collect()}
    features = []
    for launch in handmade.read_table(data_dir, "site_launches"):
        marker, lat, lon = markers.pop(launch["row_id"]), launch["lat"], launch["lon"]
        assert marker.marker_color == ("green" if launch["class"] == 1 else "red")
        if None in (lat, lon) or not (abs(lat) <= 90 and abs(lon) <= 180):
            assert marker.geojson is None
            continue
        features.append(json.loads(marker.geojson))
        assert features[-1] == {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [lon, lat]},
            "properties": {
                "label": launch["launch_site"],
                "color": marker.marker_color,
            },
        }
    assert not markers
    written_features = written.read_json_lines(spark, tmp_path / "markers")
    assert sorted(written_features, key=str) == sorted(features, key=str)


def test_marker_grid_is_partitioned_by_zoom(spark, handmade_dir, tmp_path):
    maps.marker_grid_levels(spark, handmade_dir, str(tmp_path), min_zoom=2, max_zoom=3)
    version_dir = Path(get_latest_version_path(spark, f"{tmp_path}/marker_grid"))
    assert sorted(path.name for path in version_dir.glob("zoom=*")) == [
        "zoom=2",
        "zoom=3",
    ]


def test_writes_layers_and_reports_dropped_points(spark, handmade_dir, tmp_path):
    map_objects = records(maps.site_map_layers(spark, handmade_dir, str(tmp_path)))
    layers = {
        name: written.read_json_lines(spark, tmp_path / "map_layers", f"layer={name}")
        for name in ("site", "launch", "line")
    }
    layer_counts = Counter(item["layer"] for item in map_objects)
    assert {name: len(layer) for name, layer in layers.items()} == layer_counts
    assert {
        "type": "Feature",
        "geometry": {"type": "LineString", "coordinates": [[10.0, 5.0], [10.0, 5.1]]},
        "properties": {
            "launch_site": "Split",
            "kind": "city",
            "label": "     11.12 KM",
        },
    } in layers["line"]
    dropped_counts = read_document(spark, f"{tmp_path}/points_left_out")
    assert dropped_counts == {"sites": 3, "launches": 5, "map_features": 3}


def test_layers_and_reports_accept_csv_input(spark, handmade_dir, tmp_path):
    (tmp_path / "1.csv").write_text("Lat,Long,Launch Site,class\n5,,Pad,1\n?,1,Pad,1\n")
    (tmp_path / "2.csv").write_text("Launch Site,Lat,Long,class\nPad,6,10,0\n")
    layers_df = maps.site_map_layers(spark, handmade_dir, site_csv_dir=str(tmp_path))
    points_df = layers_df.filter("layer != 'line'").select(
        "layer", "item", "lat", "lon"
    )
    assert_same_rows(
        points_df, [("site", "circle", 5.0, 10.0), ("launch", "3", 6.0, 10.0)]
    )
    sites_df = positions.launch_sites(spark, handmade_dir, site_csv_dir=str(tmp_path))
    assert_same_rows(sites_df, [("Pad", 5.0, 10.0)])
    nearby_df = surroundings.features_near_sites(
        spark, handmade_dir, 1.0, site_csv_dir=str(tmp_path)
    )
    assert_same_rows(
        nearby_df, [("Pad", 0, "coastline", 0.0), ("Pad", 1, "coastline", 0.0)]
    )

    (tmp_path / "3.csv").write_text("Launch Site,Lat\nPad,6\n")
    with pytest.raises(SchemaError, match="3.csv"):
        maps.site_map_layers(spark, handmade_dir, site_csv_dir=str(tmp_path))


@pytest.mark.parametrize("from_files", [False, True])
def test_site_report_uses_valid_records_in_delivery_order(spark, tmp_path, from_files):
    header = "Launch Site,Lat,Long,class\n"
    contents = [
        f"{header}A,,179.5,1\nA,x,0,1\n,1,1,1\n",
        f"{header}A,1,7,0\nA,2,8,\nB,91,0,1\nB\n",
    ]
    csv_files = [(7, 1, "sites", 9, contents[0]), (3, 2, "sites", 1, contents[1])]
    csv_files.append((4, 1, "labels", 1, f"{header}C,0,0,1"))
    handmade.write_table(tmp_path, "csv_files", csv_files)
    features = [(1, "city", None, 3.0, 179.5), (2, "railway", None, 1.0, 179.5)]
    handmade.write_table(
        tmp_path, "map_features", [*features, (3, "highway", None, 1.0, 181.0)]
    )
    (tmp_path / "csv").mkdir()
    for i, content in enumerate(contents):
        (tmp_path / "csv" / f"{i}.csv").write_text(content)

    km_per_degree = 6373 * math.pi / 180
    expected = [
        (
            "A",
            1.0,
            179.5,
            3,
            1,
            1 / 3,
            km_per_degree,
            None,
            0.0,
            None,
            2 * km_per_degree,
        ),
        ("B", 91.0, 0.0, 1, 1, 1.0, None, None, None, None, None),
    ]
    source_kwargs = {"site_csv_dir": f"{tmp_path}/csv"} if from_files else {}
    for _ in range(2):
        report_df = deliveries.site_report_from_csv(
            spark, str(tmp_path), f"{tmp_path}/out", **source_kwargs
        )
    assert_same_rows(report_df, expected)
    assert_same_rows(
        written.read_published_table(spark, tmp_path / "out/site_report"), expected
    )
    quarantine_df = StoredTable(spark, f"{tmp_path}/out/quarantine").read()
    assert_same_rows(
        quarantine_df.select("record_no", "reason"),
        [(2, "bad_value"), (4, "bad_width")],
    )
