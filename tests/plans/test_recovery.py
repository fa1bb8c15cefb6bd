"""Corrupt a known table one way at a time and check its record is recovered. Markup is synthetic."""

import datetime as dt

import pytest

from downrange.operators.scraping import ROW_KEY
from downrange.operators.table_repair import recover_launches
from downrange.plans.pages.records import scraped_typed_values
from downrange.plans.pages.recovery import (
    damaged_table_recovery,
    edited_table_recovery,
    recovery_agreement,
)
from tests.support import handmade
from tests.support.compare import assert_same_rows, records
from tests.support.handmade import CELLS, HEADER_ROW, make_page, row, table, utc

INTACT_RECORD = {
    "flight_no": "1",
    "launch_date": dt.date(2010, 6, 4),
    "launched_at": utc(2010, 6, 4, 18, 45),
    "booster_version": "O7 b1",
    "booster_serial": "K3.1",
    "launch_site": "Dune Field Pad 4",
    "payload": "Probe-1",
    "mass_kg": 4700.0,
    "mass_is_estimate": False,
    "orbit": "LEO",
    "customer": "Dune & Partners, Others",
    "launch_outcome": "success",
    "landing_outcome": "failure",
    "landing_place": "barge",
    "repairs": [],
    "ambiguous": False,
}

COLUMNS_BY_CELL = [
    ["launch_date", "launched_at"],
    ["booster_version", "booster_serial"],
    ["launch_site"],
    ["payload"],
    ["mass_kg", "mass_is_estimate"],
    ["orbit"],
    ["customer"],
    ["launch_outcome"],
    ["landing_outcome", "landing_place"],
]

REVERSED_HEADERS = (
    "Recovery|Result|Buyer &amp; agent|orbit|Mass at lift-off|Mission|Site|Booster|Date"
)

# Maps each corruption type to (table markup, expected overrides of INTACT_RECORD).
CORRUPTION_CASES = {
    "none": (table(HEADER_ROW, row(1)), {}),
    "footnoted number": (
        table(row("<b>1</b><sup>[4]</sup>\n")),
        {"repairs": ["flight_number"]},
    ),
    "class reordered": (
        table(row(1), css_class="collapsible wikitable plainrowheaders"),
        {"repairs": ["table_class"]},
    ),
    "class lost": (
        table(HEADER_ROW, row(1), css_class=""),
        {"repairs": ["table_class"]},
    ),
    "columns renamed and reordered": (
        table(
            "<tr><th>#<th>" + REVERSED_HEADERS.replace("|", "<th>"),
            row(1, cells=CELLS[::-1]),
        ),
        {"repairs": ["column_order"]},
    ),
    "link lost": (table(row(1, {2: "Dune Field Pad 4[2]"})), {}),
    "link split": (table(row(1, {3: "<a><i>Probe</i>-1</a>"})), {}),
    "link left open": (table(row(1, {5: "<a>LEO"})), {}),
    "misnested": (
        table(row(1, {0: "\n<b><i>4\xa0June</b> 2010,</i><!-- -->18:45"})),
        {},
    ),
    "mass in tonnes": (table(row(1, {4: "4.7 t"})), {}),
    "mass in full width": (table(row(1, {4: "４７００\u2009㎏"})), {}),
    "mass as a range": (
        table(row(1, {4: "4,400–5,000 kg"})),
        {"mass_is_estimate": True},
    ),
    "cut off": (
        table(row(1, cells=CELLS[:4]), row(2)),
        {**dict.fromkeys(sum(COLUMNS_BY_CELL[4:], [])), "repairs": ["missing_cells"]},
    ),
    **{
        f"cell {i} lost": (
            table(row(1, cells=CELLS[:i] + CELLS[i + 1 :]), row(2)),
            {
                **dict.fromkeys(names),
                "repairs": ["missing_cells"] + ["shifted_cells"] * (i < 8),
            },
        )
        for i, names in enumerate(COLUMNS_BY_CELL)
    },
    **{
        f"cell added at {i}": (
            table(row(1, cells=(*CELLS[:i], "see note", *CELLS[i:])), row(2)),
            {"repairs": ["extra_cells"] + ["shifted_cells"] * (i < 9)},
        )
        for i in range(10)
    },
}


@pytest.fixture(scope="module")
def recovered(spark):
    planned_table = table(
        HEADER_ROW, row(1), css_class="wikitable plainrowheaders collapsible planned"
    )
    pages = [
        (name, make_page(markup, planned_table))
        for name, (markup, _) in CORRUPTION_CASES.items()
    ]
    pages = spark.createDataFrame(pages, "page_id string, html string")
    return records(recover_launches(pages).filter("flight_no = '1'"))


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_record_is_recovered(recovered, damage):
    (record,) = [record for record in recovered if record["page_id"] == damage]
    assert {
        name: record[name] for name in INTACT_RECORD
    } == INTACT_RECORD | CORRUPTION_CASES[damage][1]


@pytest.fixture
def recover(spark):
    """Return a function that recovers rows in a table with a header and one intact row.

    The header and the intact row use wording that appears in no sample page.
    """
    header = "<tr><th>Nr<th>Rocket<th>Location<th>Spacecraft<th>Destination<th>Owner"
    intact_row = row(
        1, cells=["Heron Mk 2", "Point Barrow", "Ice Watcher 12", "halo", "Acme GmbH"]
    )

    def recover_rows(*rows: str) -> list[tuple]:
        pages_df = spark.createDataFrame(
            [(1, table(header, *rows, intact_row))], ["page_id", "html"]
        )
        columns = [
            "booster_version",
            "launch_site",
            "payload",
            "orbit",
            "customer",
            "ambiguous",
        ]
        return list(map(tuple, recover_launches(pages_df).select(columns).collect()))[
            :-1
        ]

    return recover_rows


def test_columns_are_inferred_from_intact_rows(recover):
    missing_booster = row(
        2, cells=["Point North", "Sea Watcher 3", "halo", "Orbix GmbH"]
    )
    missing_orbit = row(3, cells=["Egret Mk 1", "Point North", "Sea Watcher 4", "Acme"])
    assert recover(missing_booster, missing_orbit) == [
        (None, "Point North", "Sea Watcher 3", "halo", "Orbix GmbH", False),
        ("Egret Mk 1", "Point North", "Sea Watcher 4", None, "Acme", False),
    ]


def test_value_matching_two_columns_is_dropped_and_flagged_ambiguous(recover):
    damaged_row = row(2, cells=["Heron Mk 3", "Point Ice 1 B", "halo", "Acme GmbH"])
    assert recover(damaged_row) == [
        ("Heron Mk 3", None, None, "halo", "Acme GmbH", True)
    ]


def test_rowspan_and_colspan_are_expanded_in_damaged_rows(recover):
    rows = [
        "<tr><th rowspan=2>2<td rowspan=3>Point North<td>Sea Watcher 3<td>halo<td rowspan=x>Acme",
        "<tr><td>A note<td colspan=3>that uses up a row",
        "<tr><th>3<td>Heron Mk 3<td colspan=2>N/A<td>Acme",
    ]
    assert recover(*rows) == [
        (None, "Point North", "Sea Watcher 3", "halo", "Acme", False),
        ("Heron Mk 3", "Point North", None, None, "Acme", False),
    ]


def test_repaired_rows_of_edited_pages_are_consistent_with_intact_rows(
    spark, sample_dir
):
    results = records(edited_table_recovery(spark, sample_dir))
    cell_repairs = {"missing_cells", "extra_cells"}
    intact = [record for record in results if not cell_repairs & set(record["repairs"])]
    repaired = [record for record in results if cell_repairs & set(record["repairs"])]
    assert 0 < sum(record["ambiguous"] for record in repaired) < len(repaired) / 4
    for name in ("launch_date", "mass_kg"):
        assert sum(record[name] is not None for record in intact) > 0.85 * len(intact)
    for name in ("launch_outcome", "landing_outcome"):
        assert {record[name] for record in repaired} <= {
            record[name] for record in intact
        }


def test_recovery_returns_superset_of_strict_scraper_output(spark, sample_dir):
    def index_by_row_key(df):
        return {
            tuple(record[name] for name in ROW_KEY): record for record in records(df)
        }

    strict = index_by_row_key(scraped_typed_values(spark, sample_dir))
    tolerant = index_by_row_key(damaged_table_recovery(spark, sample_dir))
    assert strict.keys() < tolerant.keys()
    for name in ("launch_date", "launched_at", "mass_kg"):
        non_null_keys = [
            key for key, record in strict.items() if record[name] is not None
        ]
        assert all(tolerant[key][name] == strict[key][name] for key in non_null_keys)
        assert sum(tolerant[key][name] is not None for key in strict) > len(
            non_null_keys
        )
    outcomes = {record["launch_outcome"] for record in tolerant.values()}
    assert outcomes <= {"success", "failure", "partial failure", None}


def test_repaired_and_intact_rows_have_similar_agreement_rates(spark, sample_dir):
    report = recovery_agreement(spark, sample_dir).filter("n_compared > 0").collect()

    def weighted_agreement(rows) -> float:
        return sum(r.agreement * r.n_compared for r in rows) / sum(
            r.n_compared for r in rows
        )

    assert {row.field for row in report} == {
        "date",
        "launch_site",
        "mass",
        "orbit",
        "landing",
    }
    intact_rate = weighted_agreement([row for row in report if row.repair == "none"])
    assert (
        weighted_agreement([row for row in report if row.repair != "none"])
        > intact_rate - 0.03
        > 0.9
    )


def test_agreement_counts_only_values_present_in_both_sources(spark, tmp_path):
    tables = handmade.tables()
    tables["launches"] = [
        handmade.make_launch(
            1, date_utc="2010-06-04T18:45:00Z", launchpad="bare", payloads=["light"]
        ),
        handmade.make_launch(2),
        handmade.make_launch(3, flight_number=2),
    ]
    tables["launch_pages"] = [
        (1, "url", utc(2020), make_page(table(row(1), row(2), row(9))))
    ]
    for name, rows in tables.items():
        handmade.write_table(tmp_path, name, rows)
    expected = {
        "date": 1.0,
        "launch_site": None,
        "mass": 0.0,
        "orbit": 1.0,
        "landing": 0.0,
    }
    assert_same_rows(
        recovery_agreement(spark, str(tmp_path)),
        [
            ("none", field, int(rate is not None), rate)
            for field, rate in expected.items()
        ],
    )
