import re
from collections import defaultdict

import numpy as np
import pytest

from downrange.operators.deliveries import load_examples_from_csv
from downrange.plans.ingest import csv_deliveries
from downrange.plans.models.deliveries import landing_predictions_from_csv
from downrange.sources.outputs import StoredTable, read_document
from downrange.sources.tables import SchemaError
from tests.support import exact_models, handmade
from tests.support.compare import assert_same_rows
from tests.support.handmade import read_table


def split_csv(content: str | None) -> list[list[str]]:
    """Split CSV text into rows of fields, independently of the csv module that the jobs use."""
    text = (content or "").removeprefix("\ufeff") + "\n"
    rows, fields = [], []
    for raw, delimiter in re.findall(r'("(?:[^"]|"")*"|[^,\r\n]*)(,|\r?\n)', text):
        if raw or fields or delimiter == ",":
            fields.append(raw[1:-1].replace('""', '"') if raw.startswith('"') else raw)
        if fields and delimiter != ",":
            rows.append(fields)
            fields = []
    return rows


def parse_decimal(text: str) -> float | None:
    return (
        float(text)
        if re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def parse_integer(text: str, bits: int) -> int | None:
    is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)
    return int(text) if is_valid else None


def parse_site_record(header: list[str], fields: list[str]) -> tuple:
    required_columns = ("Launch Site", "Lat", "Long", "class")
    nulls = (None,) * 4
    if not set(required_columns) <= set(header):
        return "missing_column", *nulls
    if len(fields) != len(header):
        return "bad_width", *nulls
    site, lat, lon, label = raw_values = [
        fields[header.index(name)] for name in required_columns
    ]
    values = (
        site or None,
        parse_decimal(lat),
        parse_decimal(lon),
        parse_integer(label, 32),
    )
    if any(text and value is None for text, value in zip(raw_values, values)):
        return "bad_value", *nulls
    return "ok", *values


def infer_type(values: list[str]) -> str:
    type_checks = {
        "empty": lambda text: False,
        "bigint": lambda text: parse_integer(text, 64) is not None,
        "double": lambda text: parse_decimal(text) is not None,
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    return next(
        (name for name, check in type_checks.items() if all(map(check, values))),
        "string",
    )


def parse_csv_files(data_dir: str) -> list[tuple[dict, list[str], list[list[str]]]]:
    files = sorted(
        read_table(data_dir, "csv_files"), key=lambda f: (f["file_no"], f["file_id"])
    )
    return [
        (file, rows[0], rows[1:])
        for file in files
        if (rows := split_csv(file["content"]))
    ]


def test_site_ingest_quarantines_invalid_records_and_is_idempotent(
    spark, data_dir, tmp_path
):
    expected = [
        (file["file_id"], record_no, *parse_site_record(header, fields))
        for file, header, rows in parse_csv_files(data_dir)
        for record_no, fields in enumerate(rows, start=1)
        if file["dataset"] == "sites"
    ]
    for _ in range(2):
        assert_same_rows(
            csv_deliveries.ingest_site_csv(spark, data_dir, str(tmp_path)), expected
        )

    valid_df = StoredTable(spark, f"{tmp_path}/site_records").read()
    quarantined_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert_same_rows(
        valid_df.drop("path"), [r[:2] + r[3:] for r in expected if r[2] == "ok"]
    )
    assert_same_rows(
        quarantined_df.drop("path"), [r[:3] for r in expected if r[2] != "ok"]
    )


def test_site_directory_is_ingested_incrementally(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("A", "B"):
        (tmp_path / "in" / f"{name}.csv").write_text(
            f"Launch Site,Lat,Long,class\n{name},1,2,1\nx"
        )
        csv_deliveries.ingest_site_csv(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", from_files=True
        )
    valid_df = StoredTable(spark, f"{tmp_path}/out/site_records").read()
    assert_same_rows(valid_df.select("launch_site"), [("A",), ("B",)])
    quarantined_rows = StoredTable(spark, f"{tmp_path}/out/quarantine").read().collect()
    rejections = sorted(
        (row.path.rpartition("/")[2], row.record_no, row.reason)
        for row in quarantined_rows
    )
    assert rejections == [("A.csv", 2, "bad_width"), ("B.csv", 2, "bad_width")]


def test_training_set_joins_by_position_and_is_idempotent(spark, data_dir, tmp_path):
    features = defaultdict(list)
    labels = defaultdict(list)
    for file, header, rows in parse_csv_files(data_dir):
        for fields in rows:
            if file["dataset"] == "features":
                values = [
                    {"True": 1.0, "False": 0.0}.get(text, parse_decimal(text))
                    for text in fields
                ]
                features[file["batch_id"]].append(values)
            elif file["dataset"] == "labels":
                text = dict(zip(header, fields)).get("Class")
                labels[file["batch_id"]].append({"0": 0, "1": 1}.get(text))
    batch_counts = [
        (batch, len(features[batch]), len(labels[batch]))
        for batch in {*features, *labels}
    ]
    expected = [
        (batch, position, *pair)
        for batch, n_features, n_labels in batch_counts
        for position, pair in enumerate(zip(features[batch], labels[batch]), start=1)
        if n_features == n_labels
    ]
    for _ in range(2):
        training_df = csv_deliveries.training_set_from_csv(
            spark, data_dir, str(tmp_path)
        )
        assert_same_rows(training_df, expected)
    quarantined_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert_same_rows(
        quarantined_df, [counts for counts in batch_counts if counts[1] != counts[2]]
    )


def test_bare_carriage_return_is_not_a_record_delimiter(spark, tmp_path):
    labels = 'Note,Class\na\rb,1\n"\r",0'
    files = [(1, 1, "features", 1, "x\r\n1\n2\n"), (2, 1, "labels", 1, labels)]
    handmade.write_table(tmp_path, "csv_files", files)
    training_df = csv_deliveries.training_set_from_csv(spark, str(tmp_path))
    assert_same_rows(training_df, [(1, 1, [1.0], 1), (1, 2, [2.0], 0)])


def test_reports_late_arriving_file_for_loaded_batch(spark, tmp_path):
    initial_files = [(1, 1, "features", 1, "x\n1\n"), (2, 1, "labels", 1, "Class\n1\n")]
    for part, files in {
        "first": initial_files,
        "late": [(3, 1, "features", 0, "x\n2\n")],
    }.items():
        handmade.write_table(tmp_path, "csv_files", files, part)
        training_df = csv_deliveries.training_set_from_csv(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_same_rows(training_df, [(1, 1, [1.0], 1)])
    late_files_df = StoredTable(spark, f"{tmp_path}/out/late_files").read()
    assert_same_rows(late_files_df, [(3, 1, "features", 0)])


@pytest.mark.parametrize("from_files", [False, True])
def test_predictions_resolve_arbitrary_feature_columns_by_name(
    spark, tmp_path, from_files
):
    x = np.random.default_rng(1).normal(size=(90, 2)).round(3)
    y = (x @ [2, -1] + np.sin(np.arange(90)) > 0).astype(float)
    x[-1, 1], y[:3] = np.nan, np.nan
    contents_by_dataset = {
        "features": [
            "a b,c.d,a b\n" + "".join(f"{a},{c},9\n" for a, c in x[:40]),
            "other,c.d,a b\n" + "".join(f"?,{c},{a}\n" for a, c in x[40:-1]),
            f"a b\n{x[-1, 0]}\n",
        ],
        "labels": ["Class\n" + "".join(f"{label:.0f}\n" for label in y)],
    }
    files = [(0, 0, "features", 0, "unequal\n1\n")]
    for dataset, contents in contents_by_dataset.items():
        (tmp_path / dataset).mkdir()
        for file_no, content in enumerate(contents):
            (tmp_path / dataset / f"{file_no}.csv").write_text(content)
            files.append((len(files), 1, dataset, file_no, content))
    handmade.write_table(tmp_path, "csv_files", files)

    options = {"grid": {"c": [0.5, 2]}, "n_folds": 2, "from_files": from_files}
    actual = landing_predictions_from_csv(
        spark, str(tmp_path), f"{tmp_path}/out", **options
    )
    actual = actual.orderBy("row_id").toPandas()
    rows = exact_models.Rows(np.arange(1, 91), x, y)
    train, test = rows.split()
    roles = ["test" if row_id in test.row_id else "train" for row_id in range(4, 90)]
    assert actual.role.tolist() == ["pending"] * 3 + roles + ["incomplete"]
    assert actual.position.tolist() == rows.row_id.tolist() and set(
        actual.n_features
    ) == {2}
    weights = exact_models.fit_exact_logistic(train, actual.c[0])
    expected = exact_models.probability(rows.scaled_by(rows.usable()), weights)
    assert actual.probability.tolist() == pytest.approx(expected, abs=1e-4, nan_ok=True)
    excluded_counts = read_document(spark, f"{tmp_path}/out/rows_left_out")
    assert excluded_counts == {"unequal_batches": int(not from_files), "incomplete": 1}


def test_column_types_are_inferred_from_all_values(spark, data_dir):
    expected = []
    for file, header, rows in parse_csv_files(data_dir):
        well_formed_rows = [fields for fields in rows if len(fields) == len(header)]
        for index, name in enumerate(header):
            values = [fields[index] for fields in well_formed_rows if fields[index]]
            counts = len(values), len(well_formed_rows) - len(values)
            expected.append((file["file_id"], index, name, infer_type(values), *counts))
    assert_same_rows(csv_deliveries.csv_schema_inference(spark, data_dir), expected)


@pytest.fixture
def pair_files(spark, tmp_path):
    def write_and_load(features: list[str], labels: list[str]):
        for dataset, contents in {"features": features, "labels": labels}.items():
            (tmp_path / dataset).mkdir()
            for file_no, content in enumerate(contents):
                (tmp_path / dataset / f"{file_no}.csv").write_text(content)
        return load_examples_from_csv(
            spark, f"{tmp_path}/features", f"{tmp_path}/labels"
        )

    return write_and_load


def test_feature_and_label_directories_are_joined_by_position(pair_files):
    features = ["a,b\n1,True\n2\n", "a,b\n3,?\n"]
    labels = ["Class\n1\n", "Class\n0\nx\n"]
    examples_df, feature_names = pair_files(features, labels)
    assert feature_names == ["a", "b"]
    assert_same_rows(
        examples_df, [(1, [1.0, 1.0], 1), (2, None, 0), (3, [3.0, None], None)]
    )


@pytest.mark.parametrize(
    ("features", "labels", "error"),
    [
        (["a\n1\n2\n"], ["Class\n1\n"], ValueError),
        (["a\n1\n", "b\n2\n"], ["Class\n1\n0\n"], SchemaError),
        (["a\n1\n"], ["Outcome\n1\n"], SchemaError),
    ],
)
def test_raises_on_row_count_or_schema_mismatch(pair_files, features, labels, error):
    with pytest.raises(error):
        pair_files(features, labels)
