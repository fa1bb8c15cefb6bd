"""Load stored JSON responses into the launch, core and payload tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.operators.enrichment import deduplicate_launches
from downrange.operators.grouping import get_latest_per_key
from downrange.operators.merging import (
    append_new_sources,
    filter_new_sources,
    require_unique,
    upsert,
)
from downrange.runtime import checkpoint, resolve_output_dir, run_concurrently
from downrange.sources.files import scan_responses
from downrange.sources.outputs import StoredTable
from downrange.sources.responses import (
    RECENCY_COLUMNS,
    get_accepted_records,
    decode_responses,
    get_rejected_records,
)
from downrange.sources.tables import load_table


def ingest_launch_responses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Decode launch responses into ``launch_records`` and write invalid data to ``quarantine``.

    Every version of each launch is retained, and previously loaded responses are skipped.
    With ``from_files``, the input directory contains one JSON body per file instead of tables.
    """
    if from_files:
        responses = scan_responses(spark, input_dir, "launches")
    else:
        responses = load_table(spark, input_dir, "api_responses")
    output_root = resolve_output_dir(spark, output_dir)
    target = StoredTable(spark, f"{output_root}/launch_records")
    new_responses = filter_new_sources(responses, target, "response_id")
    records = _decode_responses(new_responses, "launches", f"{output_root}/quarantine")
    target.append(records.withColumnRenamed("id", "launch_id"))
    return target.read()


def launch_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest response record for each launch into the ``launches`` table.

    The first run initializes the target from the input launches. A record replaces an existing
    row only if it was fetched later, so the upsert is idempotent. Returns the merged table with
    the ``action`` taken on each row.
    """
    output_root = resolve_output_dir(spark, output_dir)
    responses = load_table(spark, input_dir, "api_responses")
    latest_records = _newest(
        _decode_responses(responses, "launches", f"{output_root}/quarantine")
    )

    target = StoredTable(spark, f"{output_root}/launches")
    if not target.exists():
        launches = load_table(spark, input_dir, "launches")
        target.replace(
            deduplicate_launches(launches, *latest_records.drop("id").columns)
        )
    updates = latest_records.withColumnRenamed("id", "launch_id")
    merged = upsert(target.read(), updates, "launch_id", newer_by="fetched_at")
    target.replace(merged.drop("action"))
    return merged


def lookup_tables_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest response record for each ID into the ``cores`` and ``payloads`` tables.

    The first run initializes the targets from the input tables. Returns the union of both merged
    tables, with the ``action`` taken on each row.
    """
    output_root = resolve_output_dir(spark, output_dir)
    responses = load_table(spark, input_dir, "api_responses")

    def upsert_lookup(entity: str) -> DataFrame:
        records = _decode_responses(
            responses, entity, f"{output_root}/{entity}_quarantine"
        )
        updates = _newest(records).drop("fetched_at")
        target = StoredTable(spark, f"{output_root}/{entity}")
        existing = (
            target.read() if target.exists() else load_table(spark, input_dir, entity)
        )
        merged = upsert(existing.select(updates.columns), updates, "id")
        require_unique(merged, "id", entity)
        target.replace(merged.drop("action"))
        return merged.select(F.lit(entity).alias("entity"), "*")

    cores, payloads = run_concurrently(
        spark, [lambda: upsert_lookup("cores"), lambda: upsert_lookup("payloads")]
    )
    combined = cores.unionByName(payloads, allowMissingColumns=True)
    return combined.select(*combined.drop("action").columns, "action")


def _decode_responses(
    responses: DataFrame, endpoint: str, quarantine_path: str
) -> DataFrame:
    """Decode the responses once, quarantine rejected records, and return the accepted ones."""
    decoded = checkpoint(decode_responses(responses, endpoint))
    append_new_sources(
        StoredTable(responses.sparkSession, quarantine_path),
        get_rejected_records(decoded),
        "response_id",
    )
    return get_accepted_records(decoded)


def _newest(records: DataFrame) -> DataFrame:
    return get_latest_per_key(records, ["id"], RECENCY_COLUMNS).drop(
        "response_id", "position"
    )
