import random

import numpy as np
from pyspark.sql import functions as F

from downrange.llm import decontamination
from downrange.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_passages,
)
from downrange.llm.tables import finish_step
from tests.llm import brute_force
from tests.support.compare import assert_same_rows

RNG = random.Random(1)
TEXTS = [" ".join(RNG.choices("abcDé", k=RNG.randrange(14))) for _ in range(120)]
BENCHMARK_ITEMS = [
    (i % 9, ", ".join(RNG.choices("abcdé", k=2 + i % 6))) for i in range(12)
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def assert_finds_all_contamination(docs, benchmark, **options):
    report_df = find_contamination(docs, benchmark, window_words=4, **options)
    expected = brute_force.contamination(
        list(enumerate(TEXTS)), BENCHMARK_ITEMS, width=4
    )
    assert_same_rows(
        report_df.select("doc_id", "n_words", "hit_words", "item_ids"), expected
    )
    clean_rows = [
        (doc_id, TEXTS[doc_id]) for doc_id, _, hits, _ in expected if not hits
    ]
    assert 0 < len(clean_rows) < len(TEXTS)
    assert_same_rows(
        drop_contaminated(docs, benchmark, window_words=4, **options), clean_rows
    )


def test_benchmark_over_broadcast_limit_is_processed_in_parts(spark, docs_of):
    assert_finds_all_contamination(
        docs_of(TEXTS), make_benchmark_df(spark, BENCHMARK_ITEMS), broadcast_bytes=60
    )


def test_hits_are_verified_even_if_all_hashes_collide(spark, docs_of, monkeypatch):
    monkeypatch.setattr(
        decontamination, "scramble", lambda codes: np.zeros(len(codes), np.uint64)
    )
    assert_finds_all_contamination(
        docs_of(TEXTS), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )


def test_removes_passages_without_matching_across_documents(spark, docs_of):
    docs = docs_of(
        ["Né? What is, the ANSWER! Rest. what is the answer", "what is", "the answer"]
    )
    single_partition_df = docs.coalesce(1).orderBy("doc_id")
    cleaned_df = remove_contaminated_passages(
        single_partition_df, make_benchmark_df(spark, [(1, "What is the answer")])
    )
    assert_same_rows(
        cleaned_df, [(0, "Né? ! Rest. "), (1, "what is"), (2, "the answer")]
    )


def test_empty_benchmark_matches_nothing(spark, docs_of):
    cleaned_df = remove_contaminated_passages(
        docs_of(["some words", None]), make_benchmark_df(spark, [])
    )
    assert_same_rows(cleaned_df, [(0, "some words"), (1, "")])


def test_drop_contaminated_scans_once_without_shuffle(
    spark, docs_of, no_broadcast, plan_of
):
    docs = finish_step(
        docs_of(["A question?", "another", None]).withColumn("a.b", F.lit(7))
    )
    filtered_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, "a question")]))
    plan = plan_of(filtered_df)
    assert plan.count(") Scan") == 1 and "Exchange" not in plan
    assert_same_rows(filtered_df, [(1, "another", 7), (2, None, 7)])


def test_only_hits_are_materialized_between_parts(
    spark, no_broadcast, lose_executor, monkeypatch
):
    materialized = []

    def spy_finish_step(df):
        materialized.append(finish_step(df))
        lose_executor()
        return materialized[-1]

    monkeypatch.setattr(decontamination, "finish_step", spy_finish_step)
    clean_rows = [
        (1, "another text of this id"),
        (3, None),
        *((i, f"no {i}") for i in range(4, 200)),
    ]
    rows = [*[(1, "so: one two three four!")] * 100, (2, "one two"), *clean_rows]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    docs = docs.withColumns(
        {"text_key": F.lit(7), "row": F.lit(8), "hit_words": F.lit(9)}
    )
    benchmark = make_benchmark_df(
        spark, [(5, "one two"), (4, "two three"), (3, "four")]
    )

    report_df = find_contamination(docs, benchmark, broadcast_bytes=1)
    expected = [*[(1, [1, 2, 3, 4], [3, 4, 5])] * 100, (2, [0, 1], [5])]
    expected += [(doc_id, [], []) for doc_id, _ in clean_rows]
    assert_same_rows(report_df.select("doc_id", "hit_words", "item_ids"), expected)
    filtered_df = drop_contaminated(docs, benchmark, broadcast_bytes=1)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(filtered_df, [(*row, 7, 8, 9) for row in clean_rows])
    assert materialized and all(
        "text" not in df.columns and df.count() <= 2 for df in materialized
    )
