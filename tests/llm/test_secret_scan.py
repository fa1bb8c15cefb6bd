"""All credentials in these tests are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from downrange.llm.secret_scan import RULES
from downrange.llm.trigram_index import (
    build_index,
    find_candidates,
    build_trigram_query,
)

PATTERNS = [
    *(rule.pattern for rule in RULES[:2]),
    r"ab(?:cd|e)f?gh+i",
    r"(?i:key)[-_]?(?:abc){2,}d{3}",
    r"x(?:yz){1,2}[01]{4}(?:w|uv)*!",
    r"\bfoo|b[aé]rs?t.end",
]


@settings(max_examples=200, deadline=None, database=None)
@given(st.data(), st.sampled_from(PATTERNS))
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    trigrams = {text[i : i + 3] for i in range(len(text))}
    assert any(
        all(clause & trigrams for clause in alternative)
        for alternative in build_trigram_query(pattern)
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "abc|d", "(abc)*", r"\p{L}abc", "[a[b]]cde"]
)
def test_patterns_without_required_trigrams_have_no_query(pattern):
    assert build_trigram_query(pattern) is None


def test_candidates_contain_all_trigrams_of_one_alternative(docs_of):
    docs = docs_of(
        {0: "abcd", 1: "abc", 2: "bcd abc", 63: "xyz", 64: "bcd", -1: "éxyz", 7: None}
    )
    rows = find_candidates(
        build_index(docs), {"rule": build_trigram_query("abcd|xyz")}
    ).collect()
    assert {row.block: row.candidates["rule"] for row in rows} == {
        0: 5 - 2**63,
        -1: -(2**63),
    }
