"""A globally sorted index of the captures in WARC archives, built with an external merge sort.

Each task reads an archive and writes its captures to shared storage as sorted runs of bounded
size. The runs are then range-partitioned into roughly equal sizes, and one task per range merges
its part of every run with a loser tree. A range boundary may fall within one URL's captures, so
a hot URL holding a third of all captures is still merged by many tasks.
"""

import math
import re
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downrange.llm.batches import mark_run_starts
from downrange.llm.loser_tree import merge_runs
from downrange.llm.tables import finish_step
from downrange.llm.warc import (
    CAPTURE_SCHEMA,
    URI_PUNCTUATION,
    repartition_by_archive,
    read_captures,
)
from downrange.operators.joins import skew_aware_join
from downrange.runtime import create_local_df

CAPTURES_PER_TASK = 100_000

# Sort order of the index. The last three columns are only tiebreakers.
_SORT_COLUMNS = ("url_key", "captured_at", "record_id", "path", "offset")
_RUNS_SCHEMA = f"url_key string, {CAPTURE_SCHEMA}, run bigint, rank bigint"

_WEB_URL = re.compile(
    r"(?P<scheme>https?)://(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>[^/?#]*?)\.?(?P<port>:\d*)?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key, so variants match and a site's pages sort together.

    'https://www.Example.org:443/a/?y=2&x=1#top' becomes 'org,example)/a?x=1&y=2'. Non-HTTP(S) URLs
    are only percent-encoded and lowercased.
    """
    url = quote(url, URI_PUNCTUATION).lower()
    if not (match := _WEB_URL.fullmatch(url)):
        return url
    scheme, host, port, path, query = match.groups("")
    site = ",".join(reversed(host.split("."))) + (
        "" if port == _DEFAULT_PORTS[scheme] else port
    )
    query = "&".join(sorted(query.split("&")))
    return f"{site}){path.rstrip('/') or '/'}?{query}".removesuffix("?")


def build_capture_index(
    archives: DataFrame, captures_per_task: int = CAPTURES_PER_TASK
) -> DataFrame:
    """Index the archives listed in the ``path`` column by URL key and capture time.

    Returns:
        One row per capture: position (0-based, across the whole index), url_key, capture_no
        (1-based, within the URL key), and the columns of ``warc.CAPTURE_SCHEMA``.
    """
    runs = finish_step(_build_sorted_runs(archives, captures_per_task))
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(math.ceil(runs.count() / captures_per_task), parallelism)
    partitioned = runs.repartitionByRange(n_ranges, *_SORT_COLUMNS)
    merged = finish_step(
        partitioned.mapInArrow(_merge_range, f"{_RUNS_SCHEMA}, capture_no bigint")
    )
    capture_no_offset = F.when(
        F.col("url_key") == F.col("carried_key"), F.col("carried")
    ).otherwise(0)
    return skew_aware_join(merged, _compute_range_offsets(merged), "run").select(
        (F.col("first_position") + F.col("rank")).alias("position"),
        "url_key",
        (F.col("capture_no") + capture_no_offset).alias("capture_no"),
        *StructType.fromDDL(CAPTURE_SCHEMA).names,
    )


def _build_sorted_runs(archives: DataFrame, run_length: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RUNS_SCHEMA))

    def sort_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_id = TaskContext.get().partitionId() << 32
        entries = (
            capture | {"url_key": url_key(capture["url"]), "payload": None}
            for capture in read_captures(batches)
        )
        while run := sorted(
            islice(entries, run_length), key=lambda e: [e[c] for c in _SORT_COLUMNS]
        ):
            run_id += 1
            for rank, entry in enumerate(run):
                entry.update(run=run_id, rank=rank)
            yield pa.RecordBatch.from_pylist(run, schema)

    return repartition_by_archive(archives).mapInArrow(sort_into_runs, _RUNS_SCHEMA)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the run fragments in one range partition into a single run, with the partition's id."""
    if not (input_batches := list(batches)):
        return
    # A shuffle does not preserve row order, so restore the order within each run first.
    fragments = pa.Table.from_batches(input_batches).sort_by(
        [("run", "ascending"), ("rank", "ascending")]
    )
    keys = list(
        zip(
            *(fragments[name].to_numpy().tolist() for name in _SORT_COLUMNS),
            range(len(fragments)),
        )
    )
    run_starts = np.flatnonzero(mark_run_starts(fragments["run"].to_numpy())).tolist()
    runs = [keys[start:end] for start, end in zip(run_starts, [*run_starts[1:], None])]
    merged = fragments.drop_columns(["run", "rank"]).take(
        [key[-1] for key in merge_runs(runs)]
    )

    rank = np.arange(len(merged))
    key_start_rank = np.maximum.accumulate(
        rank * mark_run_starts(merged["url_key"].to_numpy())
    )
    run_ids = np.full(len(rank), TaskContext.get().partitionId())
    for name, values in {
        "run": run_ids,
        "rank": rank,
        "capture_no": rank - key_start_rank + 1,
    }.items():
        merged = merged.append_column(name, pa.array(values))
    yield from merged.to_batches()


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Count the captures before each range, in total and for the last URL key preceding it."""
    summaries = merged.groupBy("run").agg(
        F.count("*"), F.max("url_key"), F.max_by("capture_no", "rank")
    )
    offsets = []
    position = 0
    prev_key = None
    prev_key_count = 0
    for run_id, n_captures, last_key, last_key_count in sorted(summaries.collect()):
        offsets.append((run_id, position, prev_key, prev_key_count))
        position += n_captures
        prev_key, prev_key_count = last_key, last_key_count + (
            prev_key_count if last_key == prev_key else 0
        )
    schema = "run bigint, first_position bigint, carried_key string, carried bigint"
    return create_local_df(merged.sparkSession, offsets, schema)
