import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from downrange.llm import tables
from downrange.llm.batches import flatten_bytes
from downrange.llm.suffix_array import find_maximal_repeats
from tests.llm import brute_force

BYTE_FRAGMENTS = [b"a", b"b", b"\0", b"abababab", b"a" * 9]
STRINGS = st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1, max_size=8)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(STRINGS.map(b"".join), min_size=1, max_size=4), st.integers(1, 10))
def test_maximal_repeats_and_occurrences_match_brute_force(strings, min_length):
    data, bounds = flatten_bytes(pa.array(strings))
    actual = [
        (data[repeat.first :][: repeat.length].tobytes(), sorted(repeat.places))
        for repeat in find_maximal_repeats(data, bounds, min_length)
    ]
    expected = brute_force.maximal_repeats(strings, min_length).items()
    assert sorted(actual) == sorted(
        (text, [bounds[i] + pos for i, pos in occurrences])
        for text, occurrences in expected
    )
