"""Spark session utilities shared by all jobs: configuration, checkpointing and size estimates."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_POOL_PROPERTY = "spark.scheduler.pool"

# Task functions are serialized with their own globals, so per-worker state goes in an env var.
_WORKER_FROZEN_ENV_VAR = "DOWNRANGE_WORKER_FROZEN"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets jobs in different ``scheduler_pool`` blocks share the cores evenly.
    "spark.scheduler.mode": "FAIR",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single-session application needs no class loader isolation and can reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds every launch ID, so store it on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's default Arrow batch limit is too high for wide rows such as documents, pages or files.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Below this input size per core, a file scan produces fewer tasks than there are cores.
_SMALL_SCAN_BYTES_PER_CORE = 4 << 20


def build_session(app_name: str = "downrange", **settings: str) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**RECOMMENDED_SETTINGS, **settings}).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run the block's Spark jobs in the named scheduler pool so they do not queue behind others.

    Applies to the current thread and any actions it starts through ``run_concurrently``. Requires
    ``spark.scheduler.mode`` to be FAIR.
    """
    sc = spark.sparkContext
    previous_pool = sc.getLocalProperty(_POOL_PROPERTY)
    sc.setLocalProperty(_POOL_PROPERTY, name)
    try:
        yield
    finally:
        sc.setLocalProperty(_POOL_PROPERTY, previous_pool)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session falls back to a temporary folder. A cluster must name storage
    that all executors reach and that outlives any of them.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="downrange-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if set, otherwise a new unique path on shared storage."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage so the optimizer has accurate size statistics.

    A plain checkpoint keeps the previous size estimate, which grows unbounded in iterative joins.
    """
    path = f"{get_shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Tell whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes``, the most that a task reads of its files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores for expensive per-row work such as page parsing.

    Large inputs already have enough partitions and are returned unchanged, as are streaming inputs.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimated_bytes(df) >= n_cores * _SMALL_SCAN_BYTES_PER_CORE:
        return df
    return df.repartition(n_cores)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    Wrapping the expression in a generator (``explode``) acts as an optimization barrier.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return ``schema`` with columns appended from a DDL string such as 'a int, b string'."""
    return StructType(schema.fields + StructType.fromDDL(columns_ddl).fields)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size from local rows, e.g. parameters or model weights."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max_workers or max(len(targets), 1)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]


def reduce_worker_gc_overhead() -> None:
    """Shorten garbage collection pauses between tasks. Call from the tasks of an iterative job.

    A Python worker runs garbage collection after every task, and scanning its imported modules can
    take longer than the task itself. The first call freezes all existing objects so that later
    collections skip them.
    """
    if _WORKER_FROZEN_ENV_VAR not in os.environ:
        os.environ[_WORKER_FROZEN_ENV_VAR] = "1"
        gc.freeze()
