import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from downrange.sources import outputs
from downrange.sources.outputs import StoredTable
from tests.support import written


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_read_returns_latest_overwrite_plus_later_appends(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    table.append(spark.range(1))
    table.replace(spark.range(5, 7))
    snapshot_df = table.read()
    table.append(spark.range(9, 10))
    assert ids(StoredTable(spark, str(tmp_path)).read()) == [5, 6, 9]
    assert ids(written.read_published_table(spark, tmp_path)) == [5, 6, 9]
    assert ids(snapshot_df) == [5, 6]


def test_failed_write_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert (
        ids(table.read())
        == ids(written.read_published_table(spark, tmp_path))
        == [0, 1]
    )
    table.replace(spark.range(3))
    assert ids(table.read()) == [0, 1, 2]
    assert (tmp_path / "notes.txt").exists()


def test_stage_is_rebuilt_only_when_input_or_settings_change(spark, tmp_path):
    input_path, builds = tmp_path / "input", []

    def build():
        builds.append(input_path.read_text())
        return spark.range(1)

    def run_stage(**settings):
        fingerprint = outputs.compute_fingerprint(spark, [str(input_path)], **settings)
        StoredTable(spark, f"{tmp_path}/stage").reuse_or_build(fingerprint, build)

    input_path.write_text("a")
    run_stage(seed=1)
    run_stage(seed=1)
    run_stage(seed=2)
    input_path.write_text("ab")
    run_stage(seed=2)
    assert builds == ["a", "a", "ab"]


def test_same_size_rewrite_in_subdirectory_changes_fingerprint(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    fingerprints = set()
    for mtime, content in enumerate("ab"):
        (tmp_path / "day=1/part").write_text(content)
        os.utime(tmp_path / "day=1/part", (mtime, mtime))
        fingerprints.add(outputs.compute_fingerprint(spark, [str(tmp_path)]))
    assert len(fingerprints) == 2


def test_write_document_overwrites_existing_document(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        outputs.read_document(spark, str(tmp_path))
    for value in ("old", "né"):
        outputs.write_document(spark, str(tmp_path), {"value": value})
    assert outputs.read_document(spark, str(tmp_path)) == {"value": "né"}
