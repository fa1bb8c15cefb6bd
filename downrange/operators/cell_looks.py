"""Expressions that profile each column's values and score cell text against those profiles."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default score, on a scale of 0 to 1, for a column with no example values.
NEUTRAL_SCORE = 0.3


class ColumnPattern(NamedTuple):
    """A prefix regex distinctive of one column; ``is_usual`` if nearly all of its values match."""

    pattern: str
    is_usual: bool = False


def build_column_profiles(examples: Column, column_names: Sequence[str]) -> Column:
    """Build a profile of ``words`` and ``shapes`` per column from an array of (name, text)."""

    def collect_texts(name: Column) -> Column:
        texts = F.filter(examples, lambda example: example["name"] == name)["text"]
        return F.struct(
            name.alias("name"), F.array_distinct(F.array_compact(texts)).alias("texts")
        )

    def build_profile(column: Column) -> Column:
        words = F.array_distinct(F.flatten(F.transform(column.texts, _extract_words)))
        shapes = F.array_distinct(F.transform(column.texts, _char_class_bigrams))
        return F.struct(
            column["name"].alias("name"), words.alias("words"), shapes.alias("shapes")
        )

    return F.transform(
        F.transform(F.lit(list(column_names)), collect_texts), build_profile
    )


def score_texts(
    texts: Column, profiles: Column, patterns: Mapping[str, ColumnPattern]
) -> Column:
    """Return each ``text`` with its ``scores``: one match score from 0 to 1 per column profile.

    A score is the mean of the text's Jaccard similarity to the closest known shape and its fraction
    of known words. A text that matches any ``patterns`` gets full word overlap for the matching
    columns and scores 0 for all others.
    """
    columns_expecting_match = [
        name for name, pattern in patterns.items() if pattern.is_usual
    ]

    def extract_features(text: Column) -> Column:
        matched_columns = [
            F.when(text.rlike(rf"(?U)\A(?:{patterns[name].pattern})"), name)
            for name in patterns
        ]
        features = {
            "text": text,
            "words": _extract_words(text),
            "shape": _char_class_bigrams(text),
        }
        features["signed"] = F.array_compact(F.array(matched_columns))
        return F.struct(*(value.alias(name) for name, value in features.items()))

    def score_against_profile(cell: Column, profile: Column) -> Column:
        def jaccard_similarity(known_shape: Column) -> Column:
            n_shared = F.size(F.array_intersect(cell.shape, known_shape))
            return n_shared / F.size(F.array_union(cell.shape, known_shape))

        has_pattern_match = F.size(cell.signed) > 0
        name = profile["name"]
        n_known_words = F.size(F.array_intersect(cell.words, profile.words))
        word_overlap = F.zeroifnull(F.try_divide(n_known_words, F.size(cell.words)))
        max_similarity = F.array_max(F.transform(profile.shapes, jaccard_similarity))
        return (
            F.when(has_pattern_match & ~F.array_contains(cell.signed, name), 0.0)
            .when(has_pattern_match, (F.coalesce(max_similarity, F.lit(1.0)) + 1) / 2)
            .when(F.size(profile.shapes) > 0, (max_similarity + word_overlap) / 2)
            .when(name.isin(columns_expecting_match), 0.0)
            .otherwise(NEUTRAL_SCORE)
        )

    def score_cell(cell: Column) -> Column:
        scores = F.transform(
            profiles, lambda profile: score_against_profile(cell, profile)
        )
        return F.struct(cell.text.alias("text"), scores.alias("scores"))

    return F.transform(F.transform(texts, extract_features), score_cell)


def _extract_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))


def _char_class_bigrams(text: Column) -> Column:
    """Return distinct bigrams of character classes: uppercase, other letters, digits, each symbol."""
    for pattern, class_symbol in [
        (r"[\p{L}&&\P{Lu}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{Nd}+", "9"),
    ]:
        text = F.regexp_replace(text, pattern, class_symbol)
    transition_pattern = F.lit(r"(?s)(?=((.)(?!\2).))")
    char_classes = F.concat(F.lit("^"), text, F.lit("$"))
    return F.array_distinct(F.regexp_extract_all(char_classes, transition_pattern))
