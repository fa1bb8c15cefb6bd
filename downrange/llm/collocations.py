"""Extract collocations per language from exact n-gram counts over all texts.

Only ``text`` and ``lang`` are read, so every row counts, including duplicates and rows with no id.
A null language becomes 'und' and a null text has no words. An empty table, or a language with no
frequent phrases, produces no rows. See ``prefix_free`` for the definition of words and phrases.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downrange.llm import bloom
from downrange.llm.prefix_free import (
    CHUNK_WORDS,
    count_phrases_in_chunks,
    build_chunk_dictionary,
    build_phrase_filter,
)
from downrange.llm.tables import finish_step
from downrange.operators.joins import skew_aware_join
from downrange.runtime import spread

MIN_COUNT = 30
MAX_WORDS = 4
ABSORBED_PERCENT = 80
TOP = 2000

# The score of two subphrases that only ever occur together.
MAX_SCORE = 1_000_000

# Maximum fan-in: the number of partial top-k lists that one task merges.
_LISTS_PER_MERGE = 256


def count_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    chunk_words: int = CHUNK_WORDS,
    filter_bytes: int = bloom.MAX_BYTES,
) -> DataFrame:
    """Return lang, phrase and count for phrases of up to ``max_words`` that reach ``min_count``.

    Overlapping occurrences all count. The empty phrase holds the language's total word count.

    Each phrase length is counted in a pass over the chunk dictionary. For three or more words, a
    Bloom filter of at most ``filter_bytes`` prunes most phrases with an infrequent subphrase before
    the shuffle. Neither the filter size nor ``chunk_words`` affects the result.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), "text")
    chunks = build_chunk_dictionary(
        spread(texts.toDF("lang", "text")), max_words - 1, chunk_words
    )
    dictionary = spread(finish_step(chunks))
    is_frequent = F.col("count") >= min_count

    counts_by_pass = [
        finish_step(count_phrases_in_chunks(dictionary, [0, 1, 2]).filter(is_frequent))
    ]
    for n_words in range(3, max_words + 1):
        subphrases = counts_by_pass[-1].filter(F.size(_phrase_words()) == n_words - 1)
        subphrase_filter = build_phrase_filter(subphrases, n_words - 1, filter_bytes)
        counts_by_pass.append(
            finish_step(
                count_phrases_in_chunks(dictionary, [n_words], subphrase_filter).filter(
                    is_frequent
                )
            )
        )
    return reduce(DataFrame.union, counts_by_pass)


def score_phrases(
    counts: DataFrame, absorbed_percent: int = ABSORBED_PERCENT
) -> DataFrame:
    """Score each multi-word phrase from ``count_phrases`` by its lowest-scoring split.

    A split's score is the Dice coefficient of its two subphrases, in millionths and rounded down;
    ties go to the leftmost split. A phrase is dropped if a longer phrase in ``counts`` contains it
    and has at least ``absorbed_percent`` of its count.

    Returns:
        lang, phrase, count, left_count and right_count of the split, lang_words and score.
    """
    tokenized = counts.withColumn("words", _phrase_words())
    n_words, split_pos = F.size("words"), F.col("cut")

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    # Checking one-word extensions is enough: no longer phrase is more frequent than one it contains.
    subphrase = F.explode(
        F.array(slice_phrase(1, n_words - 1), slice_phrase(2, n_words - 1))
    ).alias("phrase")
    extension_counts = tokenized.filter(n_words > 2).select("lang", subphrase, "count")
    max_extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer_count")
    )
    is_absorbed = 100 * _widen_count("longer_count") >= absorbed_percent * _widen_count(
        "count"
    )
    with_extensions = tokenized.filter(n_words > 1).join(
        max_extension_counts, ["lang", "phrase"], "left"
    )
    candidates = with_extensions.filter(F.col("longer_count").isNull() | ~is_absorbed)

    splits = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    exploded_sides = F.posexplode(
        F.array(slice_phrase(1, split_pos), slice_phrase(split_pos + 1, n_words))
    ).alias("side", "part")
    sides = splits.select("phrase", "count", "cut", "lang", exploded_sides)
    keyed_sides = sides.select(
        "phrase", "count", "cut", "side", F.struct("lang", "part").alias("key")
    )
    count_lookup = counts.select(
        F.struct("lang", F.col("phrase").alias("part")).alias("key"),
        F.col("count").alias("part_count"),
    )
    side_counts = skew_aware_join(finish_step(keyed_sides), count_lookup, "key")
    split_counts = side_counts.groupBy(
        F.col("key.lang").alias("lang"), "phrase", "count", "cut"
    ).agg(
        F.max(F.when(F.col("side") == 0, F.col("part_count"))).alias("left_count"),
        F.max(F.when(F.col("side") == 1, F.col("part_count"))).alias("right_count"),
    )
    denominator = _widen_count("left_count") + _widen_count("right_count")
    score = F.call_function(
        "div", 2 * MAX_SCORE * _widen_count("count"), denominator
    ).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    scored = (
        split_counts.groupBy("lang", "phrase", "count")
        .agg(weakest_split)
        .select("*", "weakest.*")
    )

    totals = counts.filter(F.col("phrase") == "").select(
        "lang", F.col("count").alias("lang_words")
    )
    columns = (
        "lang",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "lang_words",
        "score",
    )
    return skew_aware_join(scored, finish_step(totals), "lang").select(*columns)


def select_top_phrases(scored: DataFrame, top: int = TOP) -> DataFrame:
    """Keep the ``top`` phrases per language from ``score_phrases``, and add a 1-based ``rank``.

    Ties are broken by descending count, then by phrase in UTF-8 order. Phrases are first ranked
    within hash buckets and the partial results merged, so no task sorts an entire language.
    """

    def keep_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )

    other_columns = scored.drop("lang").columns
    n_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while n_buckets > 1:
        scored = keep_top_k(
            scored, "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        n_buckets = math.ceil(n_buckets / _LISTS_PER_MERGE)
    return keep_top_k(scored, "lang").select(
        "lang", F.col("rank").cast("bigint"), *other_columns
    )


def _phrase_words() -> Column:
    return F.split("phrase", " ")


def _widen_count(name: str) -> Column:
    """Cast a count column to decimal, so that multiplying it cannot overflow a 64-bit integer."""
    return F.col(name).cast("decimal(20, 0)")
