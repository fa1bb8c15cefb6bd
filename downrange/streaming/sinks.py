"""Idempotent sinks that apply each micro-batch exactly once, even if Spark replays it.

Each batch writes new directories, then a commit record listing all active ones. The manifest
mirrors the latest commit, so any reader can get the current rows by reading its ``paths`` as
Parquet. A batch reads only the previous commit, so metadata overhead does not grow over time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downrange.operators.grouping import get_latest_per_key
from downrange.runtime import checkpoint, session_setting
from downrange.sources import filesystem
from downrange.sources.outputs import publish_manifest, read_manifest

# Compaction threshold: this many directories with the same batch count are merged into one.
_FOLDERS_PER_MERGE = 8

# The hash function Spark uses for shuffle partitioning, as named in commit records.
_BUCKET_HASH = "murmur3"


class Sink:
    """Base class for tables with one commit per micro-batch. Subclasses implement ``_apply``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Atomically apply a batch, unless it was already committed before a restart."""
        commit_path = self._record_path(batch_id)
        if filesystem.exists(self.spark, commit_path):
            # The streaming state only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            prev_commit = self._record(batch_id - 1) if batch_id else {"paths": []}
            batch_dir = f"{self.root}/batch-{batch_id:06d}-{uuid.uuid4().hex}"
            commit = {
                "schema": batch.schema.jsonValue(),
                **self._apply(batch, prev_commit, batch_dir),
            }
            filesystem.create_text_atomically(
                self.spark, commit_path, json.dumps(commit)
            )
        publish_manifest(
            self.spark, self.root, {"batch_id": batch_id, **self._record(batch_id)}
        )

    def read(self) -> DataFrame:
        """Read the table as of its latest commit, even if a failure left the manifest stale."""
        batch_id = read_manifest(self.spark, self.root).get("batch_id", -1)
        while filesystem.exists(self.spark, self._record_path(batch_id + 1)):
            batch_id += 1
        if batch_id < 0:
            raise FileNotFoundError(f"no batch has been committed under {self.root}")
        commit = self._record(batch_id)
        return self._scan(commit["paths"], StructType.fromJson(commit["schema"]))

    def _apply(self, batch: DataFrame, prev_commit: dict, batch_dir: str) -> dict:
        """Write the batch's changes to ``batch_dir`` and return the next commit record."""
        raise NotImplementedError

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _record(self, batch_id: int) -> dict:
        return json.loads(filesystem.read_text(self.spark, self._record_path(batch_id)))

    def _record_path(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:06d}.json"


class AppendSink(Sink):
    """An append-only table. Small directories are compacted to limit the number of active paths."""

    def _apply(self, batch: DataFrame, prev_commit: dict, batch_dir: str) -> dict:
        batch_counts = prev_commit.get("n_batches", [])
        n_batches = 1
        while batch_counts.count(n_batches) == _FOLDERS_PER_MERGE - 1:
            batch_counts = batch_counts[: batch_counts.index(n_batches)]
            n_batches = n_batches * _FOLDERS_PER_MERGE
        retained = prev_commit["paths"][: len(batch_counts)]
        to_compact = prev_commit["paths"][len(batch_counts) :]
        (
            batch.union(self._scan(to_compact, batch.schema)) if to_compact else batch
        ).write.parquet(batch_dir)
        return {
            "paths": [*retained, batch_dir],
            "n_batches": [*batch_counts, n_batches],
        }


class UpsertSink(Sink):
    """A table hash-bucketed by ``keys``, where each batch rewrites only the affected buckets.

    ``merge`` takes a DataFrame and the grouping columns, and reduces any mix of existing and
    updated rows to the current rows, with the same schema. By default, an updated row replaces the
    existing row with the same key. The bucket count is fixed at the number of shuffle partitions
    configured for the first batch.

    Each bucket corresponds to one partition of a shuffle on ``keys``. A batch that is already
    partitioned this way is merged and written without another shuffle; only the existing rows are
    shuffled. Reduce each batch to its current rows first, since all rows for a key go to one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
    ):
        super().__init__(spark, root)
        self._keys, self._merge = keys, merge

    def _apply(self, batch: DataFrame, prev_commit: dict, batch_dir: str) -> dict:
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = prev_commit.get("n_buckets", n_partitions)
        # AQE would coalesce small partitions and hide the checkpoint's output partitioning.
        with session_setting(batch.sparkSession, "spark.sql.adaptive.enabled", "false"):
            updates = checkpoint(self._in_buckets(batch, n_buckets))
        affected_buckets = {
            f"bucket={n}" for n in updates.agg(F.collect_set("bucket")).first()[0]
        }
        bucket_paths = {path.rpartition("/")[2]: path for path in prev_commit["paths"]}
        if prev_commit.get("bucket_hash") != _BUCKET_HASH:
            # If the table was written with a different hash function, a key may be in any bucket.
            affected_buckets = set(bucket_paths)
        existing = self._scan(
            [bucket_paths.pop(name) for name in affected_buckets & bucket_paths.keys()],
            batch.schema,
        )
        merged = self._merged(self._in_buckets(existing, n_buckets), updates, n_buckets)
        merged.select(updates.columns).write.partitionBy("bucket").parquet(batch_dir)
        names = filesystem.list_names(self.spark, batch_dir)
        bucket_paths |= {
            name: f"{batch_dir}/{name}" for name in names if name.startswith("bucket=")
        }
        return {
            "paths": sorted(bucket_paths.values()),
            "n_buckets": n_buckets,
            "bucket_hash": _BUCKET_HASH,
        }

    def _in_buckets(self, df: DataFrame, n_buckets: int) -> DataFrame:
        """Add ``bucket`` and repartition to match. Spark skips the shuffle if it is redundant."""
        bucket = F.pmod(F.hash(*self._keys), F.lit(n_buckets))
        return df.repartition(n_buckets, *self._keys).withColumn("bucket", bucket)

    def _merged(
        self, existing: DataFrame, updates: DataFrame, n_buckets: int
    ) -> DataFrame:
        combined = updates.withColumn("_is_new", F.lit(True)).union(
            existing.select("*", F.lit(False))
        )
        # A union of co-partitioned DataFrames keeps their partitioning, so Spark skips this shuffle.
        combined = combined.repartition(n_buckets, *self._keys)
        # Putting bucket first lets the partitioned write reuse the merge's sort order.
        keys = ["bucket", *self._keys]
        if self._merge:
            return self._merge(combined.drop("_is_new"), keys)
        return get_latest_per_key(combined, keys, ["_is_new"])
