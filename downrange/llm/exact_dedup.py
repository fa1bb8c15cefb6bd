"""Deduplicate documents by exact text match, without shuffling the largest duplicate groups.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps its
longest text in code points, with ties broken by the smallest ``doc_id``. A Misra-Gries summary
finds candidate heavy-hitter digests, and an exact aggregation verifies them and selects each
group's winner (the row to keep). The winners are broadcast so that those groups are resolved
map-side, and only the remaining rows are shuffled by digest. The module uses only DataFrame
expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downrange.functions.text import column
from downrange.llm.tables import finish_step, drop_null_doc_ids, join_sparse

NUM_COUNTERS = 4096

# Each partial summary covers a run of at most 2^16 consecutive rows.
_RUN_BITS = 16


def mark_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Label each row with the ``doc_id`` that is kept for its duplicate group.

    Null, empty and blank texts are all equal, and long texts are compared in full. Each input row
    with a non-null ``doc_id`` produces one output row. Every copy of a repeated row counts towards
    ``group_size``, and all copies get the same ``kept`` value. Other columns are ignored.

    Returns:
        doc_id, keep_id, group_size, kept and text_sha256 (of the text with whitespace removed).
    """
    digests = finish_step(drop_null_doc_ids(docs).select(*_dedup_columns()))
    return _mark_duplicate_digests(digests, find_frequent_digests(digests, counters))


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Keep exactly one row per distinct text, even if the winning row is itself repeated.

    The digests identify the documents that have duplicates, and only those are reprocessed.
    """
    docs = drop_null_doc_ids(docs)
    digests = finish_step(docs.select(*_dedup_columns()))
    frequent_digests = find_frequent_digests(digests, counters)
    duplicate_ids = (
        _mark_duplicate_digests(digests, frequent_digests)
        .filter(F.col("group_size") > 1)
        .select("doc_id")
        .distinct()
    )
    duplicate_ids = finish_step(duplicate_ids)
    original_row = F.struct(*map(column, docs.columns)).alias("row")
    duplicate_rows = join_sparse(docs, duplicate_ids).select(
        original_row, *_dedup_columns()
    )
    candidates = duplicate_rows.join(
        F.broadcast(frequent_digests), "digest", "left"
    ).filter(F.col("winner").isNull() | (F.col("claim") == F.col("winner")))
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("claim"))
    winners = (
        candidates.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row")
    )
    return winners.union(
        join_sparse(docs, duplicate_ids, "left_anti").select(original_row)
    ).select("row.*")


def find_frequent_digests(
    digests: DataFrame, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return the duplicated digests that occur in more than ``1 / (counters + 1)`` of all rows.

    There are at most ``counters`` such digests, which bounds the broadcast size.

    Returns:
        digest, its exact group_size, and winner (the smallest ``claim``).
    """
    keyed = digests.withColumn("key", F.xxhash64("digest"))
    candidate_keys = F.broadcast(misra_gries(keyed.select("key"), counters))
    groups = keyed.join(candidate_keys, "key", "left_semi").groupBy("digest")
    group_stats = groups.agg(
        F.count("*").alias("group_size"), F.min("claim").alias("winner")
    )
    size_threshold = max(1, digests.count() // (counters + 1))
    return finish_step(group_stats.filter(F.col("group_size") > size_threshold))


def misra_gries(keys: DataFrame, counters: int) -> DataFrame:
    """Summarise the ``key`` column as at most ``counters`` rows of ``key`` and ``weight``.

    A weight underestimates the key's count by at most ``1 / (counters + 1)`` of all rows, so every
    key more frequent than that is included. Runs of rows are summarised independently and then
    merged. Both steps subtract the ``counters + 1``-th largest count from every counter (Agarwal
    et al., *Mergeable Summaries*, 2012).
    """
    run_id = F.shiftright(F.monotonically_increasing_id(), _RUN_BITS).alias("run")
    counts = keys.select(run_id, "key").repartition("run").groupBy("run", "key").count()
    by_count_desc = Window.partitionBy("run").orderBy(F.desc("count"))
    run_window = by_count_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.col("count") - F.zeroifnull(
        F.nth_value("count", counters + 1).over(run_window)
    )
    summaries = counts.select("key", weight.alias("weight")).filter(F.col("weight") > 0)

    merged = summaries.groupBy("key").agg(F.sum("weight").alias("weight"))
    top_keys = merged.orderBy(F.desc("weight")).limit(counters + 1)
    decrement = (
        F.when(F.count("*") > counters, F.min("weight")).otherwise(0).alias("surplus")
    )
    return (
        top_keys.agg(
            F.collect_list(F.struct("key", "weight")).alias("counters"), decrement
        )
        .select("surplus", F.inline("counters"))
        .select("key", (F.col("weight") - F.col("surplus")).alias("weight"))
        .filter(F.col("weight") > 0)
    )


def _mark_duplicate_digests(
    digests: DataFrame, frequent_digests: DataFrame
) -> DataFrame:
    joined = digests.join(F.broadcast(frequent_digests), "digest", "left")
    digest_window = Window.partitionBy("digest")
    infrequent_rows = joined.filter(F.col("winner").isNull()).withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return (
        joined.filter(F.col("winner").isNotNull())
        .unionByName(infrequent_rows)
        .select(
            "claim.doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("claim") == F.col("winner")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def _dedup_columns() -> list[Column]:
    """Return the dedup key ``digest`` and the sort key ``claim``. The smallest ``claim`` is kept."""
    normalized = text = F.coalesce("text", F.lit(""))
    for whitespace in " \t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(whitespace))
    sort_key = F.struct((-F.length(text)).alias("shortness"), "doc_id")
    return [F.unhex(F.sha2(normalized, 256)).alias("digest"), sort_key.alias("claim")]
