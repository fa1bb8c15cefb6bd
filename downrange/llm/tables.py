"""Corpus table schemas and the DataFrame helpers shared by all operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downrange.functions.text import column
from downrange.llm.bloom import split_by_bloom_filter
from downrange.runtime import checkpoint_as_table, is_broadcastable, session_setting
from downrange.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table and cast its columns to the declared schema. Extra columns are kept."""
    casts = {
        f.name: F.col(f.name).cast(f.dataType)
        for f in StructType.fromDDL(SCHEMAS[name])
    }
    return spark.read.parquet(table_path(input_dir, name)).withColumns(casts)


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null texts with ``""``."""
    return drop_null_doc_ids(docs).select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def text_key() -> Column:
    """Return a hash that distinguishes different texts with the same ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def split_conflicting_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``select_texts`` into canonical rows and conflicting rows.

    If a ``doc_id`` has several distinct texts, the one with the lowest ``text_key`` is canonical.
    """
    texts, key = select_texts(docs), text_key()
    key_ranges = texts.groupBy("doc_id").agg(
        F.min(key).alias("lowest"), F.max(key).alias("highest")
    )
    conflicts = finish_step(key_ranges.filter(F.col("lowest") != F.col("highest")))
    if conflicts.isEmpty():
        return texts, texts.limit(0)
    joined = join_sparse(texts, conflicts, "left")
    is_canonical = F.coalesce("lowest", key) == key
    return joined.filter(is_canonical).select(texts.columns), joined.filter(
        ~is_canonical
    ).select(texts.columns)


def finish_step(df: DataFrame) -> DataFrame:
    """Checkpoint a step's result to shared storage and let Spark clean up its shuffle files.

    Later steps read from the checkpoint, so losing an executor recomputes only part of one step,
    and executor disks hold the shuffle files of one step at a time. All checkpoints are retained
    until the checkpoint directory is cleared.
    """
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return checkpoint_as_table(df)


def join_sparse(
    docs: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    on: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Join a materialized ``lookup`` covering some documents, shuffling as few texts as possible.

    If ``lookup`` is small enough to broadcast, no texts are shuffled. Otherwise, a Bloom filter on
    the first join key in ``on`` keeps most unmatched documents out of the shuffle. ``how`` is
    'inner', 'left' or 'left_anti'.
    """
    if is_broadcastable(lookup):
        return docs.join(F.broadcast(lookup), list(on), how)
    ids = lookup.select(F.col(on[0]).cast(docs.schema[on[0]].dataType))
    candidates, unmatched = split_by_bloom_filter(docs, ids, on[0])
    joined = candidates.join(lookup, list(on), how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``rejected``."""
    retained = join_sparse(
        drop_null_doc_ids(docs), finish_step(rejected.select("doc_id")), "left_anti"
    )
    return retained.select(*map(column, docs.columns))
