import datetime as dt
import gzip
import io
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from downrange.llm import warc
from downrange.llm.capture_index import build_capture_index, url_key
from downrange.llm.loser_tree import merge_runs
from downrange.llm.warc_records import pack_record, unpack_records
from tests.support.compare import assert_same_rows, records

START = dt.datetime(2020, 1, 1, tzinfo=dt.UTC)

# Half of the captures are of one hot page, and timestamps are not in id order.
PAGES = [
    (
        i,
        f"http://{'www.' * (i % 4 == 0)}{f's{i % 7}' if i % 2 else 'hot'}.example.org/",
        f"<p>é\r\n\r\nWARC/1.1 {i % 40}" if i % 10 else "x",
        START + dt.timedelta(seconds=i * 37 % 50 / 4),
    )
    for i in range(120)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("web archives")
    pages = spark.createDataFrame(PAGES, ["page_id", "url", "html", "seen"]).coalesce(1)
    warc.write_archives(
        pages, str(root), F.col("seen"), min_revisit_bytes=2, archive_bytes=9000
    )
    # Simulate an orphaned file from a failed task attempt, using dummy bytes.
    (root / "v000001/archives/000000-lost.warc.gz").write_bytes(b"cut off")
    return root


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://ann@www.Example.org:443/a/?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://b.example.org:8080", "org,example,b:8080)/"),
        ("http://example.org/é b?", "org,example)/%c3%a9%20b"),
        ("About:Blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_payloads_round_trip_and_small_payloads_are_never_revisits(spark, folder):
    captures = records(warc.read_archives(warc.list_archives(spark, str(folder))))
    payloads = {record["record_id"]: record["payload"] for record in captures}
    resolved = [
        (
            record["url"],
            payloads[record["refers_to"] or record["record_id"]],
            record["captured_at"],
        )
        for record in captures
    ]
    assert_same_rows(
        resolved,
        [(url, html.encode(), captured_at) for _, url, html, captured_at in PAGES],
    )
    assert Counter(record["record_type"] for record in captures) == {
        "response": 48,
        "revisit": 72,
    }


def test_capture_index_is_sorted_across_runs_and_ranges(spark, folder):
    archives = warc.list_archives(spark, str(folder))
    index = records(
        build_capture_index(archives, captures_per_task=10).orderBy("position")
    )
    assert archives.count() > 3
    assert [entry["position"] for entry in index] == list(range(len(PAGES)))
    expected = sorted((url_key(url), captured_at) for _, url, _, captured_at in PAGES)
    assert [(entry["url_key"], entry["captured_at"]) for entry in index] == expected
    n_captures = Counter()
    for entry in index:
        n_captures[entry["url_key"]] += 1
        assert entry["capture_no"] == n_captures[entry["url_key"]]
        with open(entry["path"].removeprefix("file:"), "rb") as file:
            record = gzip.decompress(file.read()[entry["offset"] :][: entry["length"]])
        assert (
            record.startswith(b"WARC/1.1\r\n") and entry["record_id"].encode() in record
        )


def test_rejects_truncated_archive():
    archive = pack_record({"WARC-Type": "resource"}, b"block", level=1) * 2
    assert [record.block for record in unpack_records(io.BytesIO(archive))] == [
        b"block"
    ] * 2
    with pytest.raises(ValueError, match="not one whole"):
        list(unpack_records(io.BytesIO(archive[:-5])))


def test_no_payload_is_lost_when_different_pages_share_an_id(spark, tmp_path):
    rows = [(1, "a", "first"), (2, "b", "first"), (2, "b", "first"), (2, "b", "second")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path), F.timestamp_seconds("page_id"))
    payloads_df = warc.read_archives(archives).select(
        warc.extract_page_id("record_id"), "payload"
    )
    assert_same_rows(payloads_df, [(1, b"first"), (2, None), (2, None), (2, b"second")])


def test_most_responses_skip_shuffle_without_broadcast(
    spark, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(warc, "spread", lambda df: df)
    html_expr = "if(id % 10 = 0, 'same', string(id)) AS html"
    pages = spark.range(0, 2000, 1, 2).selectExpr(
        "id AS page_id", "'a' AS url", html_expr
    )
    captures = warc.read_archives(
        warc.write_archives(pages, str(tmp_path), F.lit(START))
    )
    with_ids_df = captures.withColumn("page_id", warc.extract_page_id("record_id"))
    expected = [(i, 0 if i and i % 10 == 0 else None) for i in range(2000)]
    assert_same_rows(
        with_ids_df.select("page_id", warc.extract_page_id("refers_to")), expected
    )
    file_stats_df = with_ids_df.groupBy("path").agg(
        F.count("*"), F.count_distinct(F.col("page_id") < 1000)
    )
    assert (
        sum(
            n
            for _, n, n_source_partitions in file_stats_df.collect()
            if n_source_partitions == 1
        )
        > 1700
    )
