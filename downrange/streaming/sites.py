"""Streaming job that aggregates launch outcomes per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.operators.map_layers import site_summary
from downrange.runtime import resolve_output_dir
from downrange.streaming.feeds import TableStream
from downrange.streaming.sinks import UpsertSink


def open_site_status_table(spark: SparkSession, output_dir: str) -> UpsertSink:
    """Open the table maintained by ``stream_site_status``."""
    return UpsertSink(spark, f"{output_dir}/site_status", ["launch_site"])


def stream_site_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each site's coordinates and green and red marker counts into ``site_status``.

    Coordinates come from the lowest row id that has them, regardless of arrival order.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    source = TableStream(spark, input_dir, "site_launches", job_dir)
    n_launches = F.col("n_launches")
    n_success = F.col("n_success")
    status = site_summary(source.rows).select(
        "launch_site",
        "lat",
        "lon",
        n_success.alias("n_green"),
        (n_launches - n_success).alias("n_red"),
        (n_success / n_launches).alias("success_rate"),
    )
    sink = open_site_status_table(spark, job_dir)
    source.catch_up(status, sink.write, mode="update")
    return sink.read()
