"""Publishing is atomic: readers always see a complete output, either the old or the new version."""

import csv
import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from downrange.sources import filesystem, outputs
from downrange.streaming.sinks import AppendSink
from tests.support import written
from tests.support.compare import assert_same_rows


@contextmanager
def polling(read):
    """Poll ``read`` in a background thread during the block and yield the set of observed values.

    Any exception from ``read`` is re-raised on exit, failing the test.
    """
    seen, stop_event = set(), Event()

    def poll():
        while not stop_event.wait(0.0002):
            seen.add(read())

    with ThreadPoolExecutor() as pool:
        future = pool.submit(poll)
        try:
            yield seen
        finally:
            stop_event.set()
        future.result()


def stop(*_):
    raise InterruptedError


def test_concurrent_readers_never_see_partial_manifest(spark, tmp_path):
    def publish(version: int):
        outputs.publish_manifest(
            spark, str(tmp_path), {"paths": ["folder"] * 100 * version}
        )

    publish(0)
    with (
        polling(lambda: len(written.read_published_paths(tmp_path))) as local_reads,
        polling(
            lambda: len(outputs.read_manifest(spark, str(tmp_path))["paths"])
        ) as hadoop_reads,
    ):
        for version in range(60):
            publish(version)
    assert min(len(local_reads), len(hadoop_reads)) > 5
    assert [path.name for path in tmp_path.iterdir()] == ["_manifest.json"]


def test_file_with_checksum_can_be_replaced(spark, tmp_path):
    spark.range(1).selectExpr("'old'").coalesce(1).write.text(f"{tmp_path}/out")
    (path,) = map(str, tmp_path.glob("out/part-*"))
    filesystem.replace_text_atomically(spark, path, "new text")
    assert filesystem.read_text(spark, path) == "new text"


def test_interrupted_publish_leaves_table_readable(spark, tmp_path, monkeypatch):
    sink = AppendSink(spark, str(tmp_path))
    sink.write(spark.range(1), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "swap_in", stop)
        sink.write(spark.range(1, 2), 1)
    assert_same_rows(written.read_published_table(spark, tmp_path), [(0,)])
    assert_same_rows(sink.read(), [(0,), (1,)])
    sink.write(spark.range(1, 2), 1)
    assert_same_rows(written.read_published_table(spark, tmp_path), [(0,), (1,)])
    assert json.loads((tmp_path / "_manifest.json").read_text())["batch_id"] == 1
