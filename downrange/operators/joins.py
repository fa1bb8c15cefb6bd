"""Equi-joins that handle data skew by broadcasting or salting."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.functions.text import column
from downrange.runtime import is_broadcastable, create_local_df

# Target rows per split. Skewed keys are spread over several tasks in splits of about this size.
ROWS_PER_SPLIT = 100_000

# Approximate number of rows sampled per split to detect skewed keys.
_SAMPLES_PER_SPLIT = 100

# Only the most frequent keys are salted, which bounds the size of the key list. Any other key
# accounts for less than 1/10,000 of the rows and is joined without salting.
_MAX_SKEWED_KEYS = 10_000


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    right_repeats: bool = False,
    left_keys: DataFrame | None = None,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Join like ``left.join(right, key, how)``, spreading skewed keys across tasks.

    The right side is broadcast if it fits the session's broadcast threshold. Otherwise the left
    side is sampled for skewed keys, including null. Their rows are salted, and the matching rows
    on the other side are replicated.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        right_repeats: also handle skewed keys on the right side. Inner joins only.
        left_keys: a cheaper DataFrame with the left side's ``key`` column, to sample instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_repeats and how != "inner"
    ):
        raise ValueError(f"cannot balance a {how!r} join")
    if is_broadcastable(right):
        return left.join(F.broadcast(right), key, how)

    left_skew = _find_skewed_keys(
        left if left_keys is None else left_keys, key, rows_per_split
    )
    right_skew = (
        _find_skewed_keys(right, key, rows_per_split) if right_repeats else None
    )
    salt_columns = []
    if left_skew is not None:
        left, right = _add_salt(left, right, key, left_skew, "_left_salt")
        salt_columns.append("_left_salt")
    if right_skew is not None:
        right, left = _add_salt(right, left, key, right_skew, "_right_salt")
        salt_columns.append("_right_salt")
    return left.join(right, [key, *salt_columns], how).drop(*salt_columns)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    columns: Mapping[str, str],
    on_missing: str = "null",
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join dimension columns onto ``facts``, matching ``key`` to the dimension's ``id``.

    Args:
        dimension: must be unique on ``id``.
        columns: maps dimension column names to output column names.
        on_missing: 'null' keeps facts with an unmatched key; 'error' fails the job. A null key is
            never an error and always yields nulls.
        fact_keys: a cheaper DataFrame with the facts' ``key`` column, to sample for skewed keys.
    """
    if on_missing not in ("null", "error"):
        raise ValueError(f"on_missing must be 'null' or 'error', not {on_missing!r}")
    projection = [column(name).alias(alias) for name, alias in columns.items()]
    lookup = dimension.select(
        F.col("id").alias(key), *projection, F.lit(True).alias("_found")
    )
    joined = skew_aware_join(facts, lookup, key, "left", left_keys=fact_keys)
    if on_missing == "error":
        is_valid_key = column(key).isNull() | F.col("_found").isNotNull()
        message = F.concat(F.lit(f"unknown {key}: "), column(key).cast("string"))
        joined = joined.filter(F.assert_true(is_valid_key, message).isNull())
    return joined.drop("_found")


def _find_skewed_keys(df: DataFrame, key: str, rows_per_split: int) -> DataFrame | None:
    """Return the hash and split count of each skewed key, or None if no key is skewed."""
    fraction = min(1.0, _SAMPLES_PER_SPLIT / rows_per_split)
    samples_per_split = rows_per_split * fraction
    hashes = df.select(F.xxhash64(column(key)).alias("_key_hash"))
    sample = hashes.sample(fraction=fraction, seed=1)
    counts = (
        sample.groupBy("_key_hash")
        .count()
        .filter(F.col("count") > 2 * samples_per_split)
    )
    top_keys = counts.orderBy(F.desc("count")).limit(_MAX_SKEWED_KEYS).collect()
    if not top_keys:
        return None
    splits = [
        (key_hash, math.ceil(count / samples_per_split)) for key_hash, count in top_keys
    ]
    return create_local_df(df.sparkSession, splits, "_key_hash bigint, _splits int")


def _add_salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    skewed_keys: DataFrame,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    def add_split_counts(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key_hash", F.xxhash64(column(key)))
        return hashed.join(F.broadcast(skewed_keys), "_key_hash", "left").drop(
            "_key_hash"
        )

    n_splits = F.coalesce("_splits", F.lit(1))
    # The salt must be deterministic so that a retried task sends each row to the same partition.
    # Hashing the partition id along with the row spreads out even exact duplicates.
    hashable_columns = [
        column(name)
        for name, dtype in skewed_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_columns), n_splits
    ).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), n_splits - 1))
    return (
        add_split_counts(skewed_df).withColumn(salt_column, row_salt).drop("_splits"),
        add_split_counts(other_df).withColumn(salt_column, all_salts).drop("_splits"),
    )
