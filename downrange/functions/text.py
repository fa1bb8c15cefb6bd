"""String expressions and column name helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a top-level column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches; unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_digits(text: Column) -> Column:
    """Check whether the string consists of one or more ASCII digits."""
    return matches_fully(text, "[0-9]+")


def strip(text: Column) -> Column:
    """Strip outer Unicode whitespace; ``trim`` would leave newlines and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def extract_first_match(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def map_literal(entries: Mapping[str, object]) -> Column:
    """Build a literal map column for lookups by string key."""
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))
