from collections import Counter

from downrange.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.support.compare import assert_same_rows

# A third of the rows share one hot text, and the copy with the most whitespace is kept. The
# remaining rows are duplicate pairs.
TEXTS = [
    f"hot{' ' * (i in (30, 60))}" if i % 3 == 0 else f"pair {i // 3}"
    for i in range(300)
]
EXPECTED_KEEP_IDS = [30 if i % 3 == 0 else i // 3 * 3 + 1 for i in range(300)]


def test_misra_gries_error_bound_holds_across_many_runs(spark, monkeypatch):
    monkeypatch.setattr("downrange.llm.exact_dedup._RUN_BITS", 6)
    keys_df = spark.range(1, 5001, numPartitions=5).selectExpr(
        "5000 div (id * 37 % 5000 + 1) AS key"
    )
    counts = Counter(row.key for row in keys_df.collect())
    estimates = dict(misra_gries(keys_df, 7).collect())
    assert 2 <= len(estimates) <= 7
    assert all(
        0 <= count - estimates.get(key, 0) <= 5000 / 8 for key, count in counts.items()
    )


def test_frequent_and_rare_duplicates_are_marked_consistently(docs_of):
    marked_df = mark_exact_duplicates(docs_of(TEXTS), counters=4).drop("text_sha256")
    group_sizes = Counter(EXPECTED_KEEP_IDS)
    assert_same_rows(
        marked_df,
        [
            (i, keep_id, group_sizes[keep_id], i == keep_id)
            for i, keep_id in enumerate(EXPECTED_KEEP_IDS)
        ],
    )


def test_keeps_one_row_per_text_even_with_identical_rows(docs_of, capsys):
    deduplicated_df = drop_exact_duplicates(
        docs_of(TEXTS).union(docs_of(TEXTS)), counters=4
    )
    assert_same_rows(deduplicated_df, [(i, TEXTS[i]) for i in set(EXPECTED_KEEP_IDS)])
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("hashpartitioning(digest") < plan.index("BroadcastHashJoin")
