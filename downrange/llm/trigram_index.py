"""An inverted index of byte trigrams, searched with Boolean queries derived from regexes.

Posting lists are stored as bitmaps over blocks of 64 consecutive ids. Even very common trigrams
therefore produce no large rows or skewed groups, and intersecting postings is a bitwise AND within
a block. The method follows Cox, *Regular Expression Matching with a Trigram Index*, 2012.
"""

import math
import re
from collections.abc import Mapping
from functools import reduce
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.llm.tables import select_texts

# An OR of alternatives. Each alternative is an AND of clauses, and each clause an OR of trigrams.
Query = frozenset[frozenset[frozenset[str]]]

# One expansion of a pattern: the characters allowed at each position, with None for any substring.
_CharSetSequence = tuple[frozenset[str] | None, ...]
_WILDCARD: list[_CharSetSequence] = [(None,)]

# Parts of a pattern with more expansions or trigrams than this are left out of the query. This can
# only add candidates, so no match is lost.
_MAX_CHOICES = 64

# Java and Python parse these differently: octal and vertical-space escapes, and nested classes.
_INCOMPATIBLE_REGEX_SYNTAX = re.compile(r"\\[0v]|&&|\[(?:\\.|[^\]\\])*\[")

_BLOCK_BITS = 6


def build_index(docs: DataFrame) -> DataFrame:
    """Build the postings for all texts: trigram (three UTF-8 bytes), block and docs (a bitmap).

    Persist the index to reuse it across scans. If it is queried without being persisted, Spark
    pushes the trigram filter below the aggregation and builds only the required postings.
    """
    encoded = select_texts(docs).select(
        F.shiftright("doc_id", _BLOCK_BITS).alias("block"),
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), _bit_position("doc_id")
        ).alias("doc"),
        F.col("text").cast("binary").alias("data"),
    )
    positions = F.when(
        F.length("data") >= 3, F.sequence(F.lit(1), F.length("data") - 2)
    )
    return (
        encoded.withColumn("place", F.explode(positions))
        .select(F.substring("data", F.col("place"), 3).alias("trigram"), "block", "doc")
        .groupBy("trigram", "block")
        .agg(F.bit_or("doc").alias("docs"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with a ``candidates`` map of query to bitmap."""
    clauses = {
        clause
        for query in queries.values()
        for alternative in query
        for clause in alternative
    }
    aliases = {
        clause: f"choice_{i}" for i, clause in enumerate(sorted(clauses, key=sorted))
    }
    trigram = F.col("trigram").cast("string")
    postings = index.filter(trigram.isin(sorted(frozenset().union(*clauses))))
    clause_bitmaps = postings.groupBy("block").agg(
        *(
            F.bit_or(
                F.when(trigram.isin(sorted(clause)), F.col("docs")).otherwise(0)
            ).alias(name)
            for clause, name in aliases.items()
        )
    )

    def build_bitmap(query: Query) -> Column:
        alternatives = sorted(
            sorted(aliases[clause] for clause in alternative) for alternative in query
        )
        intersections = [
            reduce(lambda a, b: a.bitwiseAND(b), map(F.col, names))
            for names in alternatives
        ]
        return reduce(lambda a, b: a.bitwiseOR(b), intersections)

    entries = [
        expr
        for name, query in queries.items()
        for expr in (F.lit(name), build_bitmap(query))
    ]
    candidates = clause_bitmaps.select(
        "block", F.create_map(*entries).alias("candidates")
    )
    return candidates.filter(
        F.exists(F.map_values("candidates"), lambda bitmap: bitmap != 0)
    )


def explode_candidates(blocks: DataFrame) -> DataFrame:
    """Explode ``find_candidates`` output into one row per doc_id with its ``queries`` by name."""
    bit = F.col("bit")
    exploded = blocks.select(
        "*", F.explode(F.lit(list(range(1 << _BLOCK_BITS)))).alias("bit")
    )
    query_names = F.map_keys(
        F.map_filter("candidates", lambda _, bitmap: F.bit_get(bitmap, bit) == 1)
    )
    doc_queries = exploded.select(
        F.shiftleft("block", _BLOCK_BITS) + bit, query_names
    ).toDF("doc_id", "queries")
    return doc_queries.filter(F.size("queries") > 0)


def build_trigram_query(pattern: str) -> Query | None:
    """Build the trigram query that every match of a Java regex must satisfy.

    Returns None if the pattern requires no trigrams or its syntax is incompatible with Python's
    ``re``.
    """
    if _INCOMPATIBLE_REGEX_SYNTAX.search(pattern):
        return None
    try:
        parsed = syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return None
    alternatives = {
        _required_trigrams(expansion)
        for expansion in _expand_pattern(parsed, parsed.state.flags)
    }
    simplified = frozenset(
        a for a in alternatives if not any(b < a for b in alternatives)
    )
    return simplified if all(simplified) else None


def _bit_position(id_column: str) -> Column:
    return F.col(id_column).bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")


def _required_trigrams(expansion: _CharSetSequence) -> frozenset[frozenset[str]]:
    return frozenset(
        frozenset(map("".join, product(*char_sets)))
        for char_sets in zip(expansion, expansion[1:], expansion[2:])
        if all(char_sets) and math.prod(map(len, char_sets)) <= _MAX_CHOICES
    )


def _expand_pattern(items: list, flags: int) -> list[_CharSetSequence]:
    if flags & re.VERBOSE:
        return _WILDCARD
    expansions: list[_CharSetSequence] = [()]
    for opcode, value in items:
        suffixes = _expand_pattern_item(opcode, value, flags)
        if len(expansions) * len(suffixes) > _MAX_CHOICES:
            suffixes = _WILDCARD
        expansions = [prefix + suffix for prefix in expansions for suffix in suffixes]
    return expansions


def _expand_pattern_item(opcode, value, flags: int) -> list[_CharSetSequence]:
    match opcode:
        case syntax.LITERAL:
            return [(_expand_character_class([(opcode, value)], flags),)]
        case syntax.IN:
            return [(_expand_character_class(value, flags),)]
        case syntax.BRANCH:
            return [
                expansion
                for branch in value[1]
                for expansion in _expand_pattern(branch, flags)
            ]
        case syntax.SUBPATTERN:
            _, added_flags, removed_flags, items = value
            return _expand_pattern(items, (flags | added_flags) & ~removed_flags)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return [()]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, items = value
            if (min_repeats, max_repeats) == (0, 1):
                return [(), *_expand_pattern(items, flags)]
            required = _expand_pattern(list(items) * min(min_repeats, 3), flags)
            if min_repeats == max_repeats <= 3:
                return required
            return [
                (*prefix, None, *suffix) for prefix in required for suffix in required
            ]
    return _WILDCARD


def _expand_character_class(members: list, flags: int) -> frozenset[str] | None:
    """Return the characters in a class of ASCII literals and ranges, or None for other classes."""
    chars = ""
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        first, last = value if opcode is syntax.RANGE else (value, value)
        if last >= 0x80:
            return None
        chars += "".join(map(chr, range(first, last + 1)))
    return frozenset(chars + chars.swapcase() if flags & re.IGNORECASE else chars)
