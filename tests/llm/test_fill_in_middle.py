import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from downrange.llm.fenwick import FenwickTree
from downrange.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from tests.llm import brute_force
from tests.support.compare import assert_same_rows


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=70)
)
def test_fenwick_tree_matches_prefix_sums(rows):
    counts = np.array(rows)
    tree = FenwickTree(counts)
    prefix_sums = np.vstack([[0, 0], counts.cumsum(axis=0)])
    assert (tree.sums_before(np.arange(len(rows) + 1)) == prefix_sums).all()
    targets = np.arange(prefix_sums[-1, 0] + 1)
    indices, sums_before = tree.descend(0, targets)
    assert (indices == np.searchsorted(prefix_sums[1:, 0], targets)).all()
    assert (sums_before == prefix_sums[indices]).all()


@pytest.mark.parametrize(
    "unit, block_bytes",
    [("word", 1), ("word", 7), ("word", 128), ("line", 5), ("character", 3)],
)
def test_split_points_match_brute_force_for_any_block_size(docs_of, unit, block_bytes):
    rng = random.Random(1)
    fragments = [*"abé漢😀\u00a0\x1c\0  \t\n\v\f\r<>", "<M", "P>"]
    texts = {
        i: "".join(rng.choices(fragments, k=rng.randrange(60)))
        for i in range(-200, 400)
    }
    result = fill_in_middle(
        docs_of(texts), InfillingConfig(unit, percent=90), block_bytes
    )
    expected = [
        (i, *brute_force.apply_infilling(i, text, unit, 90), text)
        for i, text in texts.items()
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(result.withColumn("restored", restore_text()), expected)


def test_twenty_megabyte_text_is_infilled_without_truncation(spark):
    phrase, n_repeats = "né  à 漢字\n", 1_400_000
    docs = spark.range(1).select(
        "id", F.repeat(F.lit(phrase), F.col("id").cast("int") + n_repeats)
    )
    result = fill_in_middle(docs.toDF("doc_id", "text"), InfillingConfig(percent=100))
    *metadata, output = brute_force.apply_infilling(0, phrase * n_repeats, percent=100)
    hashed_df = result.withColumn("text", F.sha2("text", 256))
    assert_same_rows(hashed_df, [(0, *metadata, brute_force.sha256(output))])


def test_round_trips_with_custom_sentinels_and_duplicate_ids(docs_of, plan_of):
    config = InfillingConfig(
        percent=100, seed=1, sentinels=("<|pre|>", "<|suf|>", "<|mid|>")
    )
    texts = ["one <P> two three", "a <|mid|> b", "<|mid <|pre |>"]
    docs = docs_of(texts).withColumn("doc_id", F.lit(5)).checkpoint()
    result = fill_in_middle(docs, config)
    is_plain = F.col("form") == "plain"
    expected = zip(texts, [False, True, False])
    assert_same_rows(result.select(restore_text(config), is_plain), expected)
    assert "Exchange" not in plan_of(result)


@pytest.mark.parametrize("sentinels", ["<P> <P> <M>", "## <S> <M>", "ab bc x!"])
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="cannot be told apart"):
        InfillingConfig(sentinels=tuple(sentinels.split()))
