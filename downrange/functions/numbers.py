"""Expressions for parsing numbers and handling NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from downrange.functions.text import matches_fully

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_GROUPED_NUMBER = r"(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite; return null for null input."""
    # Spark orders NaN above infinity.
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits ``sql_type``; return null otherwise."""
    return F.when(matches_fully(text, _INTEGER), text.try_cast(sql_type))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number strictly. A plain cast would also accept ' 1', '1d' and 'NaN'."""
    return F.when(matches_fully(text, _DECIMAL), text.try_cast("double"))


def parse_kilograms(text: Column) -> Column:
    """Parse a single mass such as '4,700 kg'; return null for ranges, estimates and free text."""
    number = F.translate(text, ", kg", "").try_cast("double")
    return F.when(matches_fully(text, _GROUPED_NUMBER + " *kg"), number)
