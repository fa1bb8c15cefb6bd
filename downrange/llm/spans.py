"""Helpers for merging half-open document spans and removing them from texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downrange.llm.tables import finish_step, join_sparse

SPANS_TYPE = "array<struct<start: int, end: int>>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; an array function would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent or overlapping (``start``, ``end``) spans per ``doc_id`` and ``group_cols``."""
    span_window = Window.partitionBy("doc_id", *group_cols).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select("doc_id", *group_cols, "start", "end")
        .repartition("doc_id")
        .withColumn("opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True)))
        .withColumn("run", F.count_if("opens").over(span_window))
        .groupBy("doc_id", *group_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def attach_spans(
    texts: DataFrame, spans: DataFrame, conflicting_texts: DataFrame
) -> DataFrame:
    """Add a sorted ``spans`` array to each text, and append ``conflicting_texts`` with no spans."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    joined = join_sparse(
        texts, finish_step(spans.groupBy("doc_id").agg(sorted_spans)), "left"
    )
    all_texts = joined.unionByName(conflicting_texts, allowMissingColumns=True)
    return all_texts.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the non-empty gaps in ``0..length`` not covered by the sorted, disjoint ``spans``."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap.end > gap.start)


def bytes_in_span(data: Column, span: Column) -> Column:
    """Return the slice of a binary value covered by ``span``."""
    return F.substring(data, span.start + 1, span.end - span.start)


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Concatenate the UTF-8 bytes of ``text`` that fall outside the sorted, disjoint ``spans``."""

    def concat_gaps(data: Column) -> Column:
        pieces = F.transform(
            complement_spans(spans, F.length(data)),
            lambda gap: bytes_in_span(data, gap),
        )
        return F.array_join(pieces.cast("array<string>"), "").cast("binary")

    return bind_once(text.cast("binary"), concat_gaps)
