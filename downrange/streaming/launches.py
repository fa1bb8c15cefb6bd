"""Streaming jobs for launch records and the raw API responses that contain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.operators.enrichment import (
    SOURCE_COLUMNS,
    LookupTables,
    enrich_flights,
    select_single_flights,
)
from downrange.operators.grouping import get_latest_per_key
from downrange.operators.shaping import utc_date
from downrange.runtime import checkpoint, with_column_evaluated_once, resolve_output_dir
from downrange.sources.responses import (
    RECENCY_COLUMNS,
    get_accepted_records,
    decode_responses,
    get_rejected_records,
)
from downrange.streaming.feeds import TableStream
from downrange.streaming.sinks import AppendSink, UpsertSink

_MONTH_KEY = ("launchpad", "month")


def stream_launch_enrichment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter, deduplicate and enrich incoming launches, appending them to ``enriched_launches``.

    The rules match the batch launch table, except that flights are not renumbered and masses are
    not imputed, since both depend on future launches. The streaming state is the set of seen ids.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    source = TableStream(spark, input_dir, "launches", job_dir, SOURCE_COLUMNS)
    lookups = LookupTables.load(spark, input_dir)
    sink = AppendSink(spark, f"{job_dir}/enriched_launches")

    def enrich_batch(flights: DataFrame, batch_id: int) -> None:
        sink.write(enrich_flights(checkpoint(flights), lookups), batch_id)

    source.catch_up(
        select_single_flights(source.rows).dropDuplicates(["launch_id"]), enrich_batch
    )
    return sink.read()


def open_monthly_landings_table(spark: SparkSession, output_dir: str) -> UpsertSink:
    """Open the table maintained by ``stream_monthly_landings``."""
    return UpsertSink(spark, f"{output_dir}/monthly_landings", _MONTH_KEY)


def stream_monthly_landings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert launch, core and landing counts per launchpad and month into ``monthly_landings``.

    Months are in UTC. Launches are deduplicated, and those without a parseable date are dropped.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    columns = ["launch_id", "launchpad", "date_utc", "cores"]
    source = TableStream(spark, input_dir, "launches", job_dir, columns)
    sink = open_monthly_landings_table(spark, job_dir)
    source.catch_up(monthly_landings(source.rows), sink.write, mode="update")
    return sink.read()


def monthly_landings(launches: DataFrame) -> DataFrame:
    """Count distinct launches, their cores and their landings per launchpad and UTC month."""
    # Selecting only this field enables nested schema pruning on cores. Unlike a filter with a
    # lambda, array_remove supports codegen.
    outcomes = F.col("cores.landing_success")
    n_landed = F.array_size(outcomes) - F.array_size(F.array_remove(outcomes, True))
    counts_per_launch = utc_date(launches, "date_utc", "date").select(
        "launch_id",
        "launchpad",
        "date",
        F.zeroifnull(F.array_size(outcomes)).alias("n_cores"),
        F.zeroifnull(n_landed).alias("n_landed"),
    )
    return (
        with_column_evaluated_once(counts_per_launch, "month", F.trunc("date", "month"))
        .drop("date")
        .dropna(subset="month")
        .dropDuplicates(["launch_id"])
        .groupBy(*_MONTH_KEY)
        .agg(
            F.count("*").alias("n_launches"),
            F.sum("n_cores").alias("n_cores"),
            F.sum("n_landed").alias("n_landed"),
        )
    )


def open_latest_launches_table(spark: SparkSession, output_dir: str) -> UpsertSink:
    """Open the table maintained by ``stream_launch_upsert``."""
    return UpsertSink(spark, f"{output_dir}/launches", ["launch_id"], _merge_versions)


def stream_launch_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each launch, with its version count, into ``launches``.

    A late-arriving older record increments the count but does not overwrite the latest version.
    Rejected records are written to ``quarantine`` with a reason.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    source = TableStream(spark, input_dir, "api_responses", job_dir)
    quarantine = AppendSink(spark, f"{job_dir}/quarantine")
    sink = open_latest_launches_table(spark, job_dir)

    def upsert_batch(responses: DataFrame, batch_id: int) -> None:
        decoded = checkpoint(decode_responses(responses, "launches"))
        quarantine.write(get_rejected_records(decoded), batch_id)
        records = get_accepted_records(decoded).withColumnRenamed("id", "launch_id")
        sink.write(
            _merge_versions(records.withColumn("n_versions", F.lit(1))), batch_id
        )

    source.catch_up(source.rows, upsert_batch)
    return sink.read().drop("response_id", "position")


def _merge_versions(
    records: DataFrame, keys: Sequence[str] = ("launch_id",)
) -> DataFrame:
    latest = get_latest_per_key(
        records, keys, RECENCY_COLUMNS, F.sum("n_versions").alias("n_all")
    )
    return latest.withColumn("n_versions", F.col("n_all")).drop("n_all")
