"""Tests for the physical plan properties that determine whether a job scales to large inputs."""

import re

import pytest

from downrange.plans.ingest import response_quality
from downrange.plans.launches import cores, quality
from downrange.plans.pages import layout, records, recovery, revisions
from downrange.plans.sites import maps, surroundings
from downrange.sources.html_pages import parse_tables
from downrange.sources.responses import decode_responses
from downrange.sources.tables import load_table
from downrange.streaming.pages import of_newest_revisions
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
        quality.launch_null_counts,
        quality.unresolved_lookups,
        cores.core_reuse_history,
        response_quality.response_audit,
        surroundings.features_near_sites,
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(
    spark, tiny_dir, no_broadcast, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", plan_of(job(spark, tiny_dir))
    )


def test_lookups_are_broadcast_only_below_threshold(spark, tiny_dir, setting, plan_of):
    assert "SortMergeJoin" not in plan_of(quality.launch_null_counts(spark, tiny_dir))
    with setting("spark.sql.autoBroadcastJoinThreshold", "1"):
        assert "Broadcast" not in plan_of(quality.launch_null_counts(spark, tiny_dir))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir, plan_of):
    assert "details" not in plan_of(quality.launch_null_counts(spark, tiny_dir))
    assert "LessThanOrEqual(lat,90.0)" in plan_of(maps.marker_clusters(spark, tiny_dir))


def test_endpoint_filter_is_pushed_down_and_json_is_parsed_once(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        decode_responses(load_table(spark, tiny_dir, "api_responses"), "launches")
    )
    assert "EqualTo(endpoint,launches)" in plan
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize(
    "job",
    [
        records.scraped_typed_values,
        layout.scrape_gap_report,
        recovery.damaged_table_recovery,
    ],
)
def test_large_page_scans_are_parsed_once_without_shuffle(
    spark, tiny_dir, plan_of, monkeypatch, job
):
    monkeypatch.setattr("downrange.runtime._SMALL_SCAN_BYTES_PER_CORE", 0)
    plan = plan_of(job(spark, tiny_dir))
    assert plan.count(") MapInArrow") == 1
    assert "Exchange" not in plan


def test_cells_are_parsed_only_for_selected_tables(spark):
    html = "<table><tr><td>a</table><table class=x><tr><td>b</table><table class=x><tr><td>c"
    pages_df = spark.createDataFrame([(html,)], "html string")
    for selector, expected_parsed in [
        ({"css_class": "x"}, [0, 1, 1]),
        ({"index": 1}, [0, 1, 0]),
    ]:
        tables = parse_tables(pages_df, ["sole_text"], **selector).first().tables
        assert [table.rows is not None for table in tables] == expected_parsed


def test_superseded_revisions_are_dropped_before_shuffle(
    spark, tiny_dir, setting, plan_of
):
    pages_df = load_table(spark, tiny_dir, "launch_pages")
    broadcast_df = revisions.get_latest_revisions(pages_df)
    assert ") Exchange" not in plan_of(broadcast_df)
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        shuffled_df = revisions.get_latest_revisions(pages_df)
        assert re.search(r"(?s)partial_max_by.*\) Exchange", plan_of(shuffled_df))
    assert_same_rows(shuffled_df, broadcast_df)
    assert re.search(
        r"(?s)rank\(.*, 1, Partial.*\) Exchange", plan_of(of_newest_revisions(pages_df))
    )
