import random

import numpy as np
import pyarrow as pa
import pytest
from downrange.llm.batches import NOT_SPACE, hash_words
from downrange.llm.jaccard_join import find_similar_pairs
from downrange.llm.shingle_segments import SimilarityConfig
from tests.llm import brute_force
from tests.support.compare import assert_same_rows


def generate_near_threshold_sets() -> list[str]:
    """Generate near-duplicate word sets of varied sizes so many pairs fall at the threshold."""
    rng, texts = random.Random(2), set()
    for size in [*range(1, 30), 37, 38, 56, 57, 86]:
        for _ in range(16):
            words = [f"w{size // 6}x{i}" for i in range(size) if rng.random() < 0.9]
            texts.add(" ".join(words + [f"own{rng.random()}"] * rng.randrange(2)))
    return sorted(texts)


@pytest.mark.parametrize("percent", [80, 55])
def test_similar_pairs_match_brute_force(docs_of, percent):
    texts = generate_near_threshold_sets()
    pairs_df, _ = find_similar_pairs(
        docs_of(texts), SimilarityConfig(1, percent), tile_shingles=400
    )
    expected = brute_force.similar_pairs(list(enumerate(texts)), 1, percent)
    assert any(
        100 * intersection == percent * union for *_, intersection, union in expected
    )
    assert_same_rows(pairs_df, expected)


def test_word_hashes_match_only_for_equal_words_of_any_length():
    words = [f"{'a' * n}{suffix}" for n in range(80) for suffix in ("b", "\0", "ca")]
    hashes, bounds = hash_words(
        pa.array([" ".join(words), "\n".join(words).upper()]), NOT_SPACE
    )
    first, second = np.split(hashes, bounds[1:2])
    assert len(set(first)) == len(words) and first.tolist() == second.tolist()
