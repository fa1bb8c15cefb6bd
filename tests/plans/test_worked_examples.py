"""Run jobs on small synthetic datasets and compare with hand-computed results."""

import datetime as dt
import math

import pytest
from downrange.plans.launches import cores, payloads, table
from downrange.plans.models import preparation
from downrange.plans.pages.records import launches_completed_from_pages
from downrange.sources.outputs import read_document
from downrange.streaming.sites import stream_site_status
from tests.support import handmade
from tests.support.compare import assert_same_rows
from tests.support.handmade import make_core, make_launch, utc

KM_PER_DEGREE = 6373 * math.pi / 180

LAUNCHES = [
    make_launch(1),
    make_launch(1),
    make_launch(
        2,
        payloads=["heavy", "gone", "gone"],
        cores=[make_core("c1", False), make_core("gone")],
    ),
    make_launch(
        3,
        payloads=["unweighed"],
        cores=[make_core("c1", None, None)],
        details='a "b",\n',
    ),
    make_launch(
        4, rocket="small", cores=[make_core("c2")], links={"patch": {"small": "s"}}
    ),
    make_launch(5, flight_number=0, payloads=["heavy"], fetched_at=utc(2020)),
    make_launch(6, date_utc="TBD", cores=[make_core(None)], details=""),
]
NEW_LAUNCH_JSON = '{"id": "new", "date_utc": "2016-01-01T00:00:00Z", "cores": [{}], "payloads": ["light"]}'
RESPONSES = [
    (
        0,
        "launches",
        "u",
        200,
        utc(2019),
        f'[{{"id": "l001", "flight_number": 9}}, {NEW_LAUNCH_JSON}, 7]',
    ),
    (
        1,
        "launches",
        "u",
        200,
        utc(2017),
        '[{"id": "l002", "a": {"b": null}}, {"id": "l001"}]',
    ),
    (2, "launches", "u", 503, utc(2019), "[]"),
    (3, "cores", "u", 200, utc(2019), '{"id": "c1", "block": 4}'),
    (4, "cores", "u", 200, utc(2019), "[]"),
    (5, "payloads", "u", 200, utc(2019), "{"),
]
SITE_LAUNCHES = [
    (10, "A", 0.0, 0.0, 1),
    (20, "A", 0.0, -0.02, 0),
    (30, "B", 0.0, 0.01, 1),
    (40, "B", 0.0, 0.01, None),
    (50, "C", 45.0, 0.0, 1),
    (60, "D", None, None, 0),
    (70, None, 0.0, 0.0, 0),
]
# These features are 0, 5.6, 4.4 and 15.6 km from site A, and 1.1, 4.4, 5.6 and 14.5 km from site B.
LONGITUDES = {"coastline": 0.0, "railway": 0.05, "highway": -0.04, "city": 0.14}

# Block is the only non-constant feature. Among rows 1-5, '2:3' has the lowest MD5 hash,
# so row 3 is the test row.
BLOCK_AND_CLASS = {1: (1, 0), 2: (1, 1), 3: (8, 0), 4: (5, 1), 5: (5, 1), 6: (None, 1)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    constant_features = dict.fromkeys(preparation.FEATURES, 1)
    constant_features |= dict.fromkeys(["grid_fins", "reused", "legs"], True)
    page_rows = [
        handmade.row(1, {0: "2 March 2015"}),
        handmade.row(3, {0: "soon", 6: "<a> </a>"}),
        handmade.row(4),
        handmade.row(6, {8: "Failure"}),
    ]
    tables = handmade.tables() | {
        "launches": LAUNCHES,
        "api_responses": RESPONSES,
        "launch_pages": [
            (1, "url", utc(2020), handmade.make_page(handmade.table(*page_rows)))
        ],
        "site_launches": SITE_LAUNCHES,
        "map_features": [
            (i, kind, None, 0.0, lon)
            for i, (kind, lon) in enumerate(LONGITUDES.items())
        ],
        "training_rows": [
            constant_features | {"row_id": row_id, "block": block, "class": label}
            for row_id, (block, label) in BLOCK_AND_CLASS.items()
        ],
    }
    path = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        handmade.write_table(path, name, rows)
    return str(path)


def test_fills_only_missing_values_and_only_from_matching_page_row(
    spark, folder, tmp_path
):
    march_date = dt.date(2015, 3, 1).replace
    customer = "Dune & Partners"
    assert_same_rows(
        launches_completed_from_pages(spark, folder, str(tmp_path)),
        [
            ("l001", 1, march_date(day=2), 100.0, "LEO", customer, True, ["customer"]),
            (
                "l003",
                3,
                march_date(day=4),
                4700.0,
                "É",
                None,
                False,
                ["landed", "payload_mass"],
            ),
            ("l004", 4, march_date(day=5), 100.0, "LEO", None, True, []),
            ("l005", 0, march_date(day=6), 4000.0, "leo ", None, True, []),
            (
                "l006",
                6,
                dt.date(2010, 6, 4),
                100.0,
                "LEO",
                customer,
                True,
                ["customer", "date"],
            ),
        ],
    )
    missing_counts = read_document(spark, f"{tmp_path}/missing_values")
    assert missing_counts["customer"] == {"before": 5, "after": 3}
