import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from downrange.llm.batches import scramble
from downrange.llm.bloom import BloomFilter
from downrange.llm.collocations import count_phrases, score_phrases, select_top_phrases
from downrange.llm.prefix_free import build_chunk_dictionary
from downrange.runtime import create_local_df
from tests.llm import brute_force
from tests.support.compare import assert_same_rows


def make_texts_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


def generate_texts(seed: int) -> list[tuple]:
    """Generate small-vocabulary texts with every separator, fixed phrases, runs and duplicates."""
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "\U0001f600",
        "\uffee",
        "x\0",
        "new york city",
        "ad\u00a0hoc",
    ]
    separators = [*" " * 20, "\t", "  ", *".,;:!?\n\v\f\r", " . "]
    rows = [
        (
            lang,
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(150))
            ),
        )
        for lang in rng.choices(["en", "", "und", None], k=60)
    ]
    return [
        *rows,
        *rows[:5],
        ("en", "la " * 5000),
        ("en", None),
        ("xx", " .. "),
        ("fr", "un"),
    ]


@pytest.mark.parametrize(
    "max_words, chunk_words, filter_bytes",
    [(4, 32, 1 << 20), (4, 1, 8), (2, 3, 8), (5, 4, 64)],
)
def test_counts_are_exact_for_any_chunk_and_filter_size(
    spark, max_words, chunk_words, filter_bytes
):
    rows = generate_texts(max_words)
    counts = brute_force.phrase_counts(rows, max_words)
    expected = [
        (lang, " ".join(words), n) for (lang, words), n in counts.items() if n >= 2
    ]
    counts_df = count_phrases(
        make_texts_df(spark, rows), 2, max_words, chunk_words, filter_bytes
    )
    assert_same_rows(counts_df, expected)


def test_ranking_matches_brute_force_without_broadcasts(spark, no_broadcast, setting):
    rows = generate_texts(7)
    scored_df = score_phrases(count_phrases(make_texts_df(spark, rows), min_count=3))
    with setting("spark.sql.shuffle.partitions", "300"):
        ranked_df = select_top_phrases(scored_df, top=70)
    assert_same_rows(
        ranked_df, brute_force.find_collocations(rows, min_count=3, top=70)
    )


def test_chunks_stay_short_for_text_without_triggers(spark):
    dictionary_df = build_chunk_dictionary(
        make_texts_df(spark, [("en", "la " * 500_000)]), window=3
    )
    assert dictionary_df.agg(F.sum(F.length("chunk"))).first()[0] < 20_000


def compute_scores(spark, counts: dict[str, int]):
    rows = [("en", phrase, count) for phrase, count in counts.items()]
    scored_df = score_phrases(
        create_local_df(spark, rows, "lang string, phrase string, count bigint")
    )
    return scored_df.select("phrase", "left_count", "right_count", "score")


def test_arithmetic_is_exact_beyond_64_bits(spark):
    big = 2**62
    counts = {"": 2 * big - 1, "a": big + 1, "b": big + 2, "c": big + 3}
    counts |= {"a b": big, "b c": big // 8 * 5, "a b c": big // 8 * 4}
    expected = [("a b", big + 1, big + 2, 999_999), ("a b c", big, big + 3, 499_999)]
    assert_same_rows(compute_scores(spark, counts), expected)


def test_ties_after_rounding_use_first_split_point(spark):
    counts = {
        "": 10**9,
        "a": 10**7 + 1,
        "b": 30,
        "c": 10**7 + 2,
        "a b": 30,
        "b c": 30,
        "a b c": 30,
    }
    assert_same_rows(compute_scores(spark, counts), [("a b c", 10**7 + 1, 30, 5)])


@pytest.mark.parametrize("max_bytes, most_strangers", [(1 << 20, 0.02), (64, 1.0)])
def test_bloom_filter_is_bounded_and_has_no_false_negatives(
    spark, max_bytes, most_strangers
):
    members, non_members = np.split(scramble(np.arange(20_000)), 2)
    hashes_df = spark.createDataFrame(pa.table({"hash": members.view(np.int64)}))
    bloom_filter = BloomFilter.of(hashes_df, len(members), max_bytes)
    assert bloom_filter.words.nbytes <= max_bytes
    assert bloom_filter.may_hold(members).all()
    assert bloom_filter.may_hold(non_members).mean() <= most_strangers
