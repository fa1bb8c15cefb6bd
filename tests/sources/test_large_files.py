"""Results must not depend on file split boundaries. The malformed files here are synthetic."""

import bz2
import csv
import gzip
import io
import json
import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from downrange.operators.deliveries import load_examples_from_csv
from downrange.plans.ingest.csv_deliveries import ingest_site_csv
from downrange.sources.csv_text import CsvGrammar
from tests.support.compare import assert_same_rows

EDGE_CASE_FRAGMENTS = [*'",\\\n {}[]', '""', "\r\n", "\n\n", "é😀", '\\"', "word"]


def generate_edge_case_rows(n_rows: int) -> list[list[str]]:
    rng = random.Random(n_rows)
    texts = (
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([1, 3, 8, 400])))
        for _ in range(n_rows)
    )
    return [
        [str(row_no), text, text[::-1][:9]]
        for row_no, text in enumerate(texts, start=1)
    ]


def to_csv_bytes(rows: list[list[str]], **dialect) -> bytes:
    csv.writer(buffer := io.StringIO(), **dialect).writerows(rows)
    return buffer.getvalue().encode()


def split_into_parts(grammar, state, data: bytes, rng) -> list[tuple[int, bytes]]:
    """Split data after randomly chosen separators and realign the parts to record boundaries.

    Return a (preceding record count, bytes) pair for each part.
    """
    candidate_offsets = [
        i + 1 for i in range(len(data) - 1) if data[i] == ord(grammar.separator)
    ]
    split_offsets = [
        0,
        *(offset for offset in candidate_offsets if rng.random() < 0.5),
        len(data),
    ]
    record_boundaries = [(0, 0)]
    for start, end in pairwise(split_offsets):
        summary = json.loads(json.dumps(grammar.summarize(data[start:end])))
        state, n_ends, first_end, last_end = grammar.cross(summary, state)
        if n_ends:
            n_before = record_boundaries[-1][0]
            record_boundaries += [
                (n_before + 1, start + first_end),
                (n_before + n_ends, start + last_end),
            ]
    return [
        (n, data[start:end])
        for (n, start), (_, end) in pairwise([*record_boundaries, (0, len(data))])
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from(['"', '"', ",", "\n", "\r\n", "a"]), max_size=40),
    st.randoms(),
)
def test_csv_record_boundaries_match_stdlib_reader(tokens, rng):
    def parse_csv(data: bytes) -> list:
        return list(filter(None, csv.reader(io.StringIO(data.decode(), newline=""))))

    data = "".join([*tokens, "\n"]).encode()
    parts = split_into_parts(CsvGrammar(), False, data, rng)
    indexed_records = [
        record
        for n_before, part in parts
        for record in enumerate(parse_csv(part), n_before)
    ]
    assert indexed_records == list(enumerate(parse_csv(data)))


def test_ingests_large_csv_deliveries(spark, tmp_path, range_bytes):
    names = [f"Pad\n{i}" for i in range(300)]
    tables = {
        "sites": [
            ["Launch Site", "Lat", "Long", "class"],
            *([name, 1, 2, 1] for name in names),
        ],
        "features": [["x"], *([i] for i in range(300))],
        "labels": [["Note", "Class"], *([name, len(name) % 2] for name in names)],
    }
    for name, rows in tables.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "all.csv").write_bytes(to_csv_bytes(rows))
    with range_bytes(4000):
        sites_df = ingest_site_csv(spark, f"{tmp_path}/sites", from_files=True)
        examples_df, _ = load_examples_from_csv(
            spark, f"{tmp_path}/features", f"{tmp_path}/labels"
        )
    assert_same_rows(
        sites_df.select("record_no", "launch_site"), enumerate(names, start=1)
    )
    expected = [(i + 1, [float(i)], len(name) % 2) for i, name in enumerate(names)]
    assert_same_rows(examples_df, expected)
