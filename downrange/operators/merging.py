"""Idempotent upserts and appends for incremental loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.operators.joins import skew_aware_join
from downrange.sources.outputs import StoredTable


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicate values."""


def upsert(
    target: DataFrame, updates: DataFrame, key: str, newer_by: str | None = None
) -> DataFrame:
    """Upsert ``updates`` into ``target``, recording each row's merge outcome in ``action``.

    Both DataFrames must be unique on ``key``. An update either replaces the whole target row,
    including with nulls ('updated'), or adds a row ('inserted'). If ``newer_by`` is set, it only
    replaces a row when it is strictly greater in that column. All other target rows are 'kept'.
    """
    values = F.struct(*(name for name in target.columns if name != key))
    joined = target.select(key, values.alias("old")).join(
        updates.select(key, values.alias("new")), key, "full"
    )
    old, new = F.col("old"), F.col("new")
    should_update = new[newer_by] > old[newer_by] if newer_by else new.isNotNull()
    action = (
        F.when(old.isNull(), "inserted")
        .when(should_update, "updated")
        .otherwise("kept")
    )
    merged_row = F.when(action == "kept", old).otherwise(new)
    return joined.select(key, merged_row.alias("row"), action.alias("action")).select(
        key, "row.*", "action"
    )


def require_unique(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``DuplicateKeyError``, naming ``table_name``, if ``key`` has duplicate values."""
    duplicate = df.groupBy(key).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{table_name}: {key} {duplicate[0]!r} occurs {duplicate[1]} times"
        )


def filter_new_sources(
    df: DataFrame, table: StoredTable, source_column: str
) -> DataFrame:
    """Keep rows whose ``source_column`` (a file, response or batch id) is not yet in ``table``."""
    if not table.exists():
        return df
    loaded_sources = table.read().select(source_column).distinct()
    return skew_aware_join(df, loaded_sources, source_column, "left_anti").select(
        df.columns
    )


def append_new_sources(table: StoredTable, df: DataFrame, source_column: str) -> None:
    """Append the rows from sources that have not been loaded into ``table`` yet."""
    table.append(filter_new_sources(df, table, source_column))
