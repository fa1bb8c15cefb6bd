"""Read an input table as a stream and run a query until all available data is processed."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from downrange.sources import filesystem
from downrange.sources.outputs import (
    StoredTable,
    get_latest_version_path,
    compute_fingerprint,
    is_up_to_date,
    new_version,
)
from downrange.sources.tables import get_declared_schema, load_table, table_path

# Minimum micro-batch count and approximate maximum micro-batch size for processing a backlog.
MIN_BATCHES = 3
MAX_BATCH_BYTES = 256 << 30


class TableStream:
    """A streaming source that exposes an input table, or selected ``columns``, as ``rows``.

    A directory table is monitored in place, so new files can keep arriving. A single-file table
    cannot grow or be split across micro-batches, so it is replayed from a multi-file copy. That
    copy and the streaming checkpoint are stored under ``work_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        table: str,
        work_dir: str,
        columns: Sequence[str] | None = None,
    ):
        self._progress = f"{work_dir}/progress"
        source_path = table_path(input_dir, table)
        schema = get_declared_schema(table, columns)
        source_df = load_table(spark, input_dir, table).select(schema.names)
        n_bytes = filesystem.get_size_bytes(spark, source_path)
        if not filesystem.is_directory(spark, source_path):
            tag = compute_fingerprint(spark, [source_path])
            source_path = _write_split_copy(
                source_df, f"{work_dir}/replay", MIN_BATCHES, tag
            )

        n_files = len(spark.read.schema(schema).parquet(source_path).inputFiles())
        n_batches = max(MIN_BATCHES, math.ceil(n_bytes / MAX_BATCH_BYTES))
        reader = spark.readStream.option(
            "maxFilesPerTrigger", max(1, n_files // n_batches)
        )
        self.rows = reader.schema(schema).parquet(source_path)

    def catch_up(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Pass each available micro-batch of ``stream``, a query on ``rows``, to ``write_batch``."""
        writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch)
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=self._progress
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _write_split_copy(df: DataFrame, root: str, n_files: int, source_tag: str) -> str:
    """Return the path of a multi-file copy of ``df``, writing it only on the stream's first run."""
    spark = df.sparkSession
    if not StoredTable(spark, root).exists():
        rows_per_file = math.ceil(df.count() / n_files)
        with new_version(spark, root, source_tag) as version_dir:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(version_dir)
    elif not is_up_to_date(spark, root, source_tag):
        raise ValueError(
            f"the file that {root} replays has changed; use a new output folder"
        )
    return get_latest_version_path(spark, root)
