import csv
import json

from downrange.operators.scraping import SCRAPED_HEADERS
from downrange.plans.launches import sql
from downrange.plans.launches.exports import launch_csv_export
from downrange.plans.pages.records import csv_file_handoff
from downrange.sources.outputs import read_document
from tests.support import plain_html
from tests.support.compare import assert_matches_sql, assert_same_rows


def test_scraped_launches_are_exported_as_single_sorted_csv(
    spark, data_dir, tmp_path, range_bytes
):
    scraped_rows = [
        row
        for page in plain_html.pages(data_dir)
        for row in plain_html.scrape_records(page)
    ]
    values = [row[3:] for row in sorted(tuple(row.values()) for row in scraped_rows)]
    with range_bytes(40_000):
        loaded_df = csv_file_handoff(spark, data_dir, str(tmp_path))
    expected = [
        (position, *(text or None for text in row))
        for position, row in enumerate(values, start=1)
    ]
    assert_same_rows(loaded_df, expected)
    (path,) = tmp_path.iterdir()
    with open(tmp_path / "web_scraped.csv", newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert header == list(SCRAPED_HEADERS.values()) and path.is_file()
    assert records == [[text or "" for text in row] for row in values]


def test_rerun_overwrites_export_directory(spark, tiny_dir, handmade_dir, tmp_path):
    for data_dir in (tiny_dir, handmade_dir):
        exported_df = launch_csv_export(spark, data_dir, str(tmp_path))
    assert_matches_sql(exported_df, handmade_dir, sql.EXPORTED_LAUNCHES)
    reader = spark.read.options(header=True, multiLine=True, escape='"', lineSep="\n")
    assert (
        reader.csv(str(tmp_path), recursiveFileLookup=True).count()
        == exported_df.count()
    )
    assert_same_rows(launch_csv_export(spark, handmade_dir, in_parts=True), exported_df)
