"""Remove runs of lines that already occur earlier in the corpus.

Lines are split on LF and compared with surrounding ASCII whitespace trimmed. A window is three
consecutive non-blank lines, so neither a single common line nor the spacing between paragraphs
counts as a duplicate. Only window digests are shuffled to find the duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.llm.spans import (
    attach_spans,
    total_span_length,
    complement_spans,
    merge_spans,
    bind_once,
)
from downrange.llm.tables import finish_step, split_conflicting_texts
from downrange.operators.joins import skew_aware_join

WINDOW_LINES = 3


def find_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return the maximal line spans covered by any occurrence of a window after its first.

    Occurrences are ordered by ``doc_id``, then line number. Windows overlap and are evaluated on
    the original input. A document with too few lines has no windows.

    Returns:
        doc_id, start and end: zero-based line numbers, with end exclusive.
    """
    return _find_duplicate_line_spans(split_conflicting_texts(docs)[0], window_lines)


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove the spans found by ``find_repeated_lines``, including any blank lines inside them.

    A null text is treated as empty, and long texts are not truncated. Every row with a ``doc_id``
    yields one output row, and duplicate rows do not count as repeats of each other. If an id has
    conflicting texts, one is processed and the others are unchanged. Other columns are ignored.

    Returns:
        doc_id, n_lines (1 for an empty text), n_removed, spans (of lines) and the remaining text.
    """
    spans = F.col("spans")
    lines = F.split("text", "\n")

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = F.transform(
            complement_spans(spans, F.size(lines)),
            lambda gap: F.sequence(gap.start, gap.end - 1),
        )
        return F.array_join(
            F.transform(F.flatten(kept_indices), lambda i: F.get(lines, i)), "\n"
        )

    texts, conflicts = split_conflicting_texts(docs)
    return attach_spans(
        texts, _find_duplicate_line_spans(texts, window_lines), conflicts
    ).select(
        "doc_id",
        F.size(lines).cast("bigint").alias("n_lines"),
        total_span_length(spans).alias("n_removed"),
        "spans",
        F.when(F.size(spans) > 0, bind_once(lines, join_remaining_lines))
        .otherwise(F.col("text"))
        .alias("text"),
    )


def _find_duplicate_line_spans(texts: DataFrame, window_lines: int) -> DataFrame:
    windows = F.inline(_hash_line_windows(F.col("text"), window_lines))
    occurrences = finish_step(texts.select("doc_id", windows))
    position = F.struct("doc_id", "start")
    position_ranges = occurrences.groupBy("digest").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    repeated_digests = finish_step(
        position_ranges.filter(F.col("first") != F.col("last")).drop("last")
    )
    duplicates = skew_aware_join(occurrences, repeated_digests, "digest").filter(
        position != F.col("first")
    )
    return finish_step(merge_spans(duplicates))


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return a text's windows as an array of (128-bit digest, start line, exclusive end line)."""

    def trim_and_number(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(" \t\v\f\r")).alias("content"),
            line_number.alias("number"),
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(line: Column, i: Column) -> Column:
            content = F.concat_ws(
                "\n", *(lines[i + offset].content for offset in range(window_lines))
            )
            return F.struct(
                F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"),
                line.number.alias("start"),
                (lines[i + window_lines - 1].number + 1).alias("end"),
            )

        n_windows = F.greatest(F.size(lines) - window_lines + 1, F.lit(0))
        return F.transform(F.slice(lines, 1, n_windows), hash_window)

    lines = F.transform(F.split(text, "\n"), trim_and_number)
    return bind_once(F.filter(lines, lambda line: line.content != ""), build_windows)
