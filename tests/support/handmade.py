"""Small edge-case input tables. All values, including the malformed text, are synthetic."""

import datetime as dt
import json
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downrange.operators.scraping import LAUNCH_TABLE_CLASS
from downrange.plans.models.preparation import FEATURES
from downrange.sources.tables import SCHEMAS


def write_table(data_dir: Path, name: str, rows: list, part: str | None = None) -> None:
    """Write rows (dicts or tuples) as a single-file Parquet table, or as one ``part`` file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path = Path(data_dir, f"{name}.parquet", *([f"{part}.parquet"] if part else []))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tables() -> dict[str, list]:
    return {
        "launches": _build_launches(),
        "rockets": [
            ("small", "Orvane 1"),
            ("big", "Orvane 7"),
            ("alike", "orvane 1"),
            ("x", None),
        ],
        "launchpads": [
            ("pad", 'Field, "North"', 10.5, -20.25),
            ("bare", None, None, nan),
        ],
        "payloads": [
            ("light", "a", 100.0, "LEO"),
            ("heavy", "b", 4000.0, "leo "),
            ("zero", None, 0.0, ""),
            ("unweighed", "d", None, "É"),
            ("nan", "e", nan, None),
        ],
        "cores": [("c1", 5, 3, "K1"), ("c2", None, None, "K1"), ("idle", 1, 0, None)],
        "api_responses": _build_responses(),
        "launch_pages": _build_pages(),
        "csv_files": _build_csv_files(),
        "site_launches": [(3 * i + 1, *row) for i, row in enumerate(_SITE_LAUNCHES)][
            ::-1
        ],
        "map_features": [
            (i, kind, None, *coords) for i, (kind, *coords) in enumerate(_FEATURES)
        ][::-1],
        "training_rows": _build_training_rows(),
    }


def utc(year: int, month: int = 1, day: int = 1, *time: int) -> dt.datetime:
    return dt.datetime(year, month, day, *time, tzinfo=dt.UTC)


def make_core(core_id="c1", landed=True, landing_type="Barge") -> dict:
    hardware = {
        "flight": 1,
        "gridfins": True,
        "reused": False,
        "legs": landed,
        "landpad": "z",
    }
    return {
        "core": core_id,
        **hardware,
        "landing_success": landed,
        "landing_type": landing_type,
    }


def make_launch(number: int, **changes) -> dict:
    return {
        "launch_id": f"l{number:03d}",
        "flight_number": number,
        "date_utc": f"2015-03-{number % 28 + 1:02d}T10:00:00.000Z",
        "rocket": "big",
        "launchpad": "pad",
        "payloads": ["light"],
        "cores": [make_core()],
        "fetched_at": utc(2018),
        **changes,
    }


def _build_launches() -> list[dict]:
    dates = [
        "2020-11-13T23:59:59.999Z",
        "2020-11-14T00:00:00Z",
        "2020-11-13T20:00:00-05:00",
        "2020-11-14T03:00:00+05:30",
        "2015-12-31T23:30:00-01:00",
        "1969-12-31T23:59:59.5Z",
        "2015-02-30T10:00:00.000Z",
        "2015-03-01T24:00:00Z",
        "2015-03-01T10:00:00",
        "2015-03-01T10:00:00Z\n",
        "2015-03-01",
        "TBD",
        "",
        None,
    ]
    payloads = [
        None,
        [],
        [None],
        ["light", "light", "gone", None, "unweighed", "heavy", "nan"],
    ]
    payloads += [[name] for name in ("heavy", "zero", "unweighed", "nan", "gone")]
    cores = [
        None,
        [],
        [None],
        [make_core(None)],
        [make_core("gone", False)],
        [make_core("c2", None, None)],
    ]
    cores += [
        [
            make_core(),
            make_core("c2", None),
            None,
            make_core(),
            make_core("gone"),
            make_core("gone"),
        ],
        [make_core("")],
    ]
    details = [
        "",
        " pad ",
        'a "b", c',
        "back\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "\n",
        '""',
        "#🚀",
    ]
    changes = [
        *({"date_utc": value} for value in dates),
        *({"payloads": value} for value in payloads),
        *({"cores": value} for value in cores),
        *({"details": value, "success": False} for value in details),
        *({"rocket": value} for value in ("small", "alike", "x", "gone", None)),
        *({"launchpad": value} for value in ("bare", "gone", None)),
        {"flight_number": 1, "payloads": ["heavy"], "fetched_at": utc(2019)},
        {
            "flight_number": 0,
            "payloads": ["nan"],
            "fetched_at": utc(2018, 12, 31, 23, 59, 59),
        },
        {
            "fairings": {"reused": True},
            "links": {"article": "a", "patch": {"small": "s"}},
        },
    ]
    rows = [
        make_launch(number, **change) for number, change in enumerate(changes, start=1)
    ]
    return rows + rows[::4] + [rows[0]] * 30


def make_api_launch(launch_id, **changes) -> dict:
    """Build a launch record in the API response format."""
    fields = {**make_launch(7), "id": launch_id, **changes}
    return {
        key: value
        for key, value in fields.items()
        if key not in ("launch_id", "fetched_at")
    }


def _build_responses() -> list[tuple]:
    valid_body = json.dumps([make_api_launch("never-stored")])
    invalid_items = [
        7,
        "x",
        None,
        [make_api_launch("nested")],
        {},
        {"id": 5},
        {"id": None},
        {"ID": "upper"},
    ]
    edge_case_items = [
        {"id": "bare", "a.b": {"": 1.5, "deep": {"er": {"est": True}}, "empty": {}}},
        make_api_launch("text-number", flight_number="12"),
        make_api_launch("fraction", flight_number=7.5),
        make_api_launch("huge", flight_number=10**30),
        make_api_launch(
            'é"\\\n', payloads=[], cores=[None, {"core": "c1", "surplus": 1}]
        ),
    ]
    responses = [
        (
            "launches",
            200,
            2019,
            json.dumps(
                [make_api_launch("l001", rocket=None), make_api_launch("new")], indent=2
            ),
        ),
        (
            "launches",
            200,
            2019,
            json.dumps([make_api_launch("new", flight_number=n) for n in (8, 9)]),
        ),
        (
            "launches",
            200,
            2017,
            json.dumps(
                [make_api_launch("new", flight_number=1), make_api_launch("l002")]
            ),
        ),
        (
            "launches",
            200,
            2018,
            " \n"
            + json.dumps([make_api_launch("l003"), make_api_launch("dropped")])
            + "\r\n",
        ),
        (
            "launches",
            200,
            2020,
            json.dumps([make_api_launch("dropped", date_utc="TBD")]),
        ),
        ("launches", 200, 2019, json.dumps(invalid_items + edge_case_items)),
        *(
            ("launches", 200, 2019, body)
            for body in (None, "", " ", "[]", "null", "3", "<p>Busy")
        ),
        *(
            ("launches", 200, 2019, valid_body + suffix)
            for suffix in (" junk", "]", valid_body, ",1")
        ),
        ("launches", 200, 2019, valid_body[:-1]),
        ("launches", 200, 2019, valid_body.replace('"', "'")),
        ("launches", 200, 2019, json.dumps(make_api_launch("no-array"))),
        ("launches", 503, 2019, valid_body),
        ("launches", None, 2019, None),
        ("cores", 200, 2019, '{"id": "c1", "block": 4, "status": "lost"}'),
        ("cores", 200, 2018, '{"id": "c1", "block": 3, "serial": "stale"}'),
        ("cores", 200, 2019, '{"id": "c9", "reuse_count": 1}'),
        ("cores", 200, 2019, '{"id": "c9", "reuse_count": 2}'),
        ("cores", 200, 2019, '[{"id": "c2"}]'),
        ("cores", 200, 2019, '{"error": "slow down"}'),
        ("payloads", 200, 2019, '{"id": "light", "mass_kg": 7, "orbit": null}'),
        ("payloads", 200, 2019, '{"id": "c1", "mass_kg": 1.25e3}'),
        ("payloads", 404, 2019, '{"id": "heavy"}'),
        ("Launches", 200, 2019, valid_body),
    ]
    return [
        (
            response_id,
            endpoint,
            f"https://api.example/{response_id % 3}",
            status,
            utc(year),
            body,
        )
        for response_id, (endpoint, status, year, body) in enumerate(responses)
    ]


HEADER_ROW = (
    "<tr><th>Flight No.\n</th><th>Date and<br/>time (<a>UTC</a>)\n</th>"
    "<th><a>Version,<br/>Booster</a> <sup><a>[b]</a></sup>\n</th><th>Launch site\n</th>"
    "<th>Payload<sup><a>[c]</a></sup>\n</th><th>Payload mass\n</th><th>Orbit\n</th>"
    "<th>Customer\n</th><th>Launch<br/>outcome\n</th><th><a>Booster<br/>landing</a>\n</th></tr>"
)

CELLS = (
    "4 June 2010,<br/>18:45\n",
    "<a>O7 b1</a><sup>[7]</sup><br/>K3.1<sup>[8]</sup>\n",
    "<a>Dune Field Pad 4</a>\n",
    "<a>Probe-1</a>\n",
    "4,700&nbsp;kg (10,400 lb)\n",
    "<a>LEO</a>\n",
    "<a>Dune &amp; Partners</a>, <a>Others</a>\n",
    "Success\n",
    "Failure<sup>[9]</sup><br/><small>(barge)</small>\n",
)


def row(heading, changes: dict[int, str] | None = None, cells=CELLS) -> str:
    texts = [(changes or {}).get(index, cell) for index, cell in enumerate(cells)]
    return f"<tr><th>{heading}</th>{''.join(f'<td>{text}</td>' for text in texts)}</tr>"


def table(*rows: str, css_class: str = LAUNCH_TABLE_CLASS) -> str:
    return f'<table class="{css_class}"><tbody>{"".join(rows)}</tbody></table>'


def make_page(*body: str, title: str = "<title> Flights &ndash; log</title>") -> str:
    unrelated_tables = (
        "<table></table><table class=box><tr><th>1</th><td>x</td></tr></table>"
    )
    script = "<script>s = '<title>no</title><table><tr><th>0'</script><!-- <table> -->"
    return f"<!DOCTYPE html><html><head>{script}{title}</head><body>{unrelated_tables}{''.join(body)}</body>"


def _build_pages() -> list[tuple]:
    masses = [
        "",
        " \n",
        "Classified",
        "~5,000-6,000 kg[3]",
        "１４２００\u2009㎏",
        "Évalué",
        "12.5kg",
    ]
    masses += ["4,70 kg", "kg", "7 KG", "<b>1,000</b> kg, 2 kg", "🚀"]
    dates = [
        "",
        "31 June 2010,<br>18:45",
        "04\xa0July 2011, <br> 23:59:59\xa0",
        "June 2010<br>TBD",
    ]
    dates += [
        "4 june 2010<br>10:00",
        ",2 March 2015,,<!-- c -->24:00",
        "\n<b>1 May 2012</b>",
    ]
    versions = ["<a>V1</a>\n", "V1\n", "<a>V1</a> <br><a>B02</a>\n", "<a><i>V</i>1</a>"]
    links = [
        "plain",
        "<a></a>x",
        "<a><i>deep</i></a>",
        "<a><i>two</i> parts</a>",
        "a < b > c",
    ]
    headings = ["<b>3</b>", "4<sup>[1]</sup>", "", "\xa05 ", "6a", "<b>7</b>\n"]
    headings += ["٣", "007", "9" * 20]
    edge_case_table = table(
        HEADER_ROW,
        *(row(10 + i, {4: text}) for i, text in enumerate(masses)),
        *(row(24 + i, {0: text}) for i, text in enumerate(dates)),
        *(row(50 + i, {1: text}) for i, text in enumerate(versions)),
        *(row(60 + i, {2: text}) for i, text in enumerate(links)),
        *map(row, headings),
        row(70, cells=CELLS[:3]),
        f"<tr><td colspan=9>Note{table(row(71))} after</td></tr>",
        row("<!-- c -->72"),
        row(1),
    )
    unclosed_table = f"<TABLE CLASS='{LAUNCH_TABLE_CLASS}' title='a>b'>"
    unclosed_table += "<TR><TH>80<TD><i>x<TD>y</b><TR><TH>81"
    renamed_header = HEADER_ROW.replace("Customer", "Orbit").replace(
        "Launch site", "Site<i></i><b>s</b>"
    )
    revisions = [
        ("a", utc(2020), make_page(edge_case_table, table(row("8<sup>x</sup>")))),
        (
            "b",
            utc(2020),
            make_page(table(HEADER_ROW, row(1), row(2), row(2, {5: "<a>GTO</a>"}))),
        ),
        ("b", utc(2021), "<title>Busy</title><p>Try later."),
        (
            "b",
            utc(2021, 6, 9, 23, 59, 59),
            make_page(table(row(2, {5: "", 7: "Success"}), row(3))),
        ),
        (
            "b",
            utc(2021, 6, 9, 23, 59, 59),
            make_page(table(row(3), row(2, {5: "", 7: "Success"}))),
        ),
        (
            "b",
            utc(2021, 6, 10),
            make_page(table(renamed_header, row(4)), title="<TITLE></TITLE>"),
        ),
        ("b", utc(2019), make_page(table(row(1)), title="")),
        ("c", utc(2020), make_page(table(row(90)))),
        ("c", utc(2021), None),
        ("d", utc(2020), ""),
        (
            "e",
            utc(2022),
            make_page(table(row(91), css_class="wikitable"), "<table>" * 2)
            + unclosed_table,
        ),
        (
            "f",
            utc(2020),
            make_page(table(row(92), css_class=f"{LAUNCH_TABLE_CLASS} planned")),
        ),
    ]
    return [(page_id, *revision) for page_id, revision in enumerate(revisions)]


def _build_csv_files() -> list[tuple]:
    site_csvs = [
        '\ufeff"class",Long,Note,Lat,Launch Site\r\n\r\n1,2.5,"a,\r\n""b""",-1e1, Pad \r\n,,,,\r\n',
        "Launch Site,Lat,Long,class\nA,1,2\nA,1,2,1,9\nA,1 ,2,1\nA,NaN,2,1\nA,1,2,1.0\n"
        'A,1,2,2147483648\nA,+999,"-0",-7\n"",1d,2,1\nA,"1\n",2,1\n \n',
        "Launch Site,lat,Long,class\nA,1,2,1\n",
        "Launch Site,Lat,Long,class\n",
        "a,a,b,c,d\n9223372036854775807,9223372036854775808,TRUE,1,\n-1,+2,false,true,\n",
        "\n\n",
        "",
        None,
    ]
    rows = [(0, "sites", number, content) for number, content in enumerate(site_csvs)]
    rows += [
        (1, "features", 2, "x,y\n5,?\n,1e-2\n"),
        (1, "features", 1, '\ufeffx,y\r\n1,True\r\n\r\n"2",False'),
        (1, "features", 2, "x,y\n7,true,9\n"),
        (1, "features", 3, None),
        (1, "labels", 1, 'Date,Class\n"a\nb",1\nb,0\nc,2\n'),
        (1, "labels", 5, "Class,Date\n1,a\n 1,b\n"),
        (2, "features", 1, "x\n1\n2\n"),
        (2, "labels", 1, "Class\n1\n"),
        (3, "labels", 1, "Class\n1\n"),
        (4, "features", 1, "x\n1\n2\n"),
        (4, "labels", 1, "Date,Class\nshort\n"),
        (4, "labels", 2, "Date\n1\n"),
    ]
    return [(file_id, *values) for file_id, values in enumerate(rows)]


_SITE_LAUNCHES = [
    ("Split", None, 10.0, 1),
    ("Split", nan, 20.0, 0),
    ("Split", 5.0, 20.0, None),
    ("Split", 5.0, 10.0, 2),
    ("split", 5.0, 10.01, 1),
    ('Île "Q"', -0.0, 0.0, 1),
    ('Île "Q"', 0.0, 180.0, 1),
    (None, 0.0, -0.0, 0),
    ("East of the line", 30.0, -179.995, 1),
    ("West of the line", 30.0, 179.995, 0),
    ("Pole", 90.0, 0.0, 1),
    ("By the pole", 89.99, -135.0, 1),
    ("Out of range", 91.0, 10.0, 1),
    ("Out of range", 45.0, 10.0, 0),
    ("Nowhere", None, nan, 0),
    ("Endless", inf, 0.0, 0),
    *((f"Chain {9 - i}", -40 + 0.017 * i, 60.0, i % 2) for i in range(8)),
    ("Past the chain", -39.862, 60.0, 1),
    *[("Busy", -33.0, 151.0, 1)] * 12,
]

_FEATURES = [
    ("coastline", 5.0, 10.0),
    ("coastline", 5.0, 10.0),
    ("coastline", 30.0, 179.99),
    ("coastline", 89.98, 45.0),
    ("coastline", -90.0, 0.0),
    ("coastline", nan, 10.0),
    ("railway", 30.01, -179.99),
    ("railway", 5.0, 10.0451),
    ("railway", 89.99, -135.0),
    ("highway", 30.0, 180.0),
    ("highway", 0.0, -0.02),
    ("highway", 0.0, 0.02),
    ("city", 5.1, 10.0),
    ("city", 33.0, -29.0),
    ("city", 0.0, 181.0),
    ("City", -33.0, 151.0),
    (None, -33.05, 151.0),
    ("airfield", None, None),
]


def _build_training_rows() -> list[dict]:
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(130):
        values = {name: float(rng.integers(2)) for name in FEATURES}
        values |= {name: bool(values[name]) for name in ("grid_fins", "reused", "legs")}
        values |= {
            name: int(rng.integers(1, 6))
            for name in ("flights", "block", "reused_count")
        }
        values |= {
            "program_day": int(rng.integers(6000)),
            "core_count": 1,
            "orbit_escape": 0.1,
        }
        values["payload_mass"] = float(rng.lognormal(8))
        latent_score = values["block"] + 2 * values["legs"] + rng.normal()
        rows.append({**values, "class": int(latent_score > 4)})
    rows += [{**rows[0], "class": i % 2} for i in range(60)]
    rows += [{**rows[1], "payload_mass": value} for value in (None, nan, inf, -inf)]
    rows += [{**rows[2], "legs": None}, {**rows[3], "class": 2}]
    rows += [{**base_row, "class": None} for base_row in (*rows[:6], *rows[-6:])]
    return [
        {"row_id": 7 * i - 20, **values}
        for i, values in enumerate(rng.permutation(rows))
    ]
