"""Decode stored HTTP responses into typed records and separate out invalid ones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downrange.functions.json_values import (
    get_json_field,
    get_json_string,
    parse_json_strict,
)
from downrange.runtime import with_column_evaluated_once, spread
from downrange.sources.tables import LAUNCH_FIELDS

OK = "ok"

# This endpoint returns an array of records; all others return a single object.
LIST_ENDPOINT = "launches"

# DDL schema of the fields decoded from each endpoint's records, excluding the id.
RECORD_FIELDS: Mapping[str, str] = {
    "launches": LAUNCH_FIELDS,
    "cores": "block int, reuse_count int, serial string",
    "payloads": "name string, mass_kg double, orbit string",
}

# Sort key for versions of a record: the greatest value is the latest version.
RECENCY_COLUMNS = ("fetched_at", "response_id", "position")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each response body, adding ``verdict`` and ``items`` columns.

    ``verdict`` is the first match of: 'bad_status' (not 200), 'bad_json' (not exactly one
    well-formed value), 'bad_shape' (wrong top-level type for the endpoint), otherwise 'ok'.
    ``items`` is an array of variants holding the elements of a JSON array, or otherwise the single
    value. It is null if the status is not 200 or the JSON is malformed.
    """
    # JSON allows duplicate object keys, but Spark treats them as malformed by default.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    is_success = F.col("status").eqNullSafe(200)
    body = F.when(is_success, F.col("body"))
    parsed = with_column_evaluated_once(
        spread(responses), "value", parse_json_strict(body)
    )
    parsed = parsed.withColumn(
        "opening", F.left(F.ltrim("body", F.lit(" \t\r\n")), F.lit(1))
    )
    value = F.col("value")
    first_char = F.col("opening")
    expected_first_char = F.when(F.col("endpoint") == LIST_ENDPOINT, "[").otherwise("{")
    validation_status = (
        F.when(~is_success, "bad_status")
        .when(value.isNull(), "bad_json")
        .when(first_char != expected_first_char, "bad_shape")
        .otherwise(OK)
    )
    items = F.when(first_char == "[", value.try_cast("array<variant>")).when(
        value.isNotNull(), F.array(value)
    )
    return parsed.withColumns({"verdict": validation_status, "items": items}).drop(
        "opening", "value"
    )


def record_id(item: Column) -> Column:
    """Return the item's id, or null if the item is not an object with a string id."""
    return get_json_string(item, "id")


def decode_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Decode one endpoint's responses using its declared schema.

    The result has one row per item of a valid response and one row per invalid response.
    ``reason`` is null for accepted records. Otherwise it is the response's ``verdict``, or 'no_id'
    for an item without an id, and ``content`` holds the rejected text.
    """
    parsed = parse_responses(responses.filter(F.col("endpoint") == endpoint))
    is_valid = F.col("verdict") == OK
    exploded = parsed.select(
        "response_id",
        "url",
        "fetched_at",
        "verdict",
        F.when(~is_valid, F.col("body")).alias("body"),
        F.posexplode_outer(F.when(is_valid, F.col("items"))).alias("position", "item"),
    )
    is_empty_array = is_valid & F.col("position").isNull()
    items = exploded.filter(~is_empty_array).withColumn("id", record_id(F.col("item")))
    fields = [
        get_json_field(F.col("item"), field.name, field.dataType).alias(field.name)
        for field in StructType.fromDDL(RECORD_FIELDS[endpoint])
    ]
    reason = F.when(~is_valid, F.col("verdict")).when(F.col("id").isNull(), "no_id")
    content = F.when(~is_valid, F.col("body")).when(
        F.col("id").isNull(), F.to_json("item")
    )
    rejection_cols = ["url", reason.alias("reason"), content.alias("content")]
    return items.select(
        "response_id", "position", "id", *fields, "fetched_at", *rejection_cols
    )


def get_accepted_records(decoded: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``decode_responses``."""
    return decoded.filter(F.col("reason").isNull()).drop("url", "reason", "content")


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return rows rejected by ``decode_responses``; ``position`` is null for a whole response."""
    rejected = decoded.filter(F.col("reason").isNotNull())
    return rejected.select(
        "response_id", "position", "url", "fetched_at", "reason", "content"
    )
