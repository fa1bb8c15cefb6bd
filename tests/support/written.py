"""Read job outputs directly from their files, as an external consumer would."""

import csv
import json
from pathlib import Path

from downrange.sources.outputs import get_latest_version_path


def read_csv_export(spark, root: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and records of a CSV export, in file order."""
    headers, rows = set(), []
    for path in sorted(Path(get_latest_version_path(spark, str(root))).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        headers.add(tuple(header))
        rows += records
    (header,) = headers
    return list(header), rows


def read_json_lines(spark, root: Path, subfolder: str = "") -> list[dict]:
    files = Path(get_latest_version_path(spark, str(root)), subfolder).glob("part-*")
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def read_published_paths(root: Path) -> list[str]:
    return json.loads((root / "_manifest.json").read_text())["paths"]


def read_published_table(spark, root: Path):
    """Read the Parquet directories listed in an output's manifest."""
    return spark.read.parquet(*read_published_paths(root))
