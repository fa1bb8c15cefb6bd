"""Data quality checks on stored API responses, ahead of downstream processing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.json_values import json_type
from downrange.runtime import checkpoint
from downrange.sources.responses import OK, parse_responses, record_id
from downrange.sources.tables import load_table


def response_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count responses, distinct URLs, records and missing IDs per endpoint and ``verdict``."""
    responses = parse_responses(load_table(spark, input_dir, "api_responses"))
    records = F.when(F.col("verdict") == OK, F.col("items"))
    records_without_id = F.filter(records, lambda item: record_id(item).isNull())
    return responses.groupBy("endpoint", "verdict").agg(
        F.count("*").alias("n_responses"),
        F.count_distinct("url").alias("n_urls"),
        F.zeroifnull(F.sum(F.array_size(records))).alias("n_records"),
        F.zeroifnull(F.sum(F.array_size(records_without_id))).alias("n_without_id"),
    )


def response_field_census(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the flattened field paths and JSON types of raw records to detect schema drift.

    Records with the same schema flatten to the same fields, so they are counted per schema first.
    Only one sample record per schema is then flattened, one nesting level at a time.
    """
    responses = parse_responses(load_table(spark, input_dir, "api_responses"))
    records = responses.select(
        "endpoint", "fetched_at", F.explode("items").alias("value")
    )
    schema_samples = records.groupBy(
        "endpoint", F.schema_of_variant("value").alias("layout")
    ).agg(
        F.any_value("value").alias("value"),
        F.count("*").alias("n_values"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    is_object = json_type(F.col("value")) == "object"
    objects = (
        schema_samples.filter(is_object)
        .drop("layout")
        .withColumn("path", F.lit(None).cast("string"))
    )

    leaf_dfs = []
    while not leaf_dfs or not objects.isEmpty():
        members = checkpoint(_explode_members(objects))
        leaf_dfs.append(members.filter(~is_object))
        objects = members.filter(is_object)

    return (
        reduce(DataFrame.unionByName, leaf_dfs)
        .groupBy("endpoint", "path", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.sum("n_values").alias("n_values"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _explode_members(objects: DataFrame) -> DataFrame:
    """Explode each JSON object in ``value`` to one row per member, appending its key to ``path``."""
    entries = F.explode(F.col("value").cast("map<string, variant>"))
    return (
        objects.select("*", entries.alias("key", "member"))
        .withColumns(
            {"path": F.concat_ws(".", "path", "key"), "value": F.col("member")}
        )
        .drop("key", "member")
    )
