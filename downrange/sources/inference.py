"""Infer the data types of string columns from all of their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.functions.numbers import parse_decimal, parse_integer
from downrange.functions.text import matches_fully

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?"

# Each chain is ordered from narrowest to widest: a type can be widened to any later one.
_TYPE_WIDENING_CHAINS = (
    ("int", "bigint", "decimal(38,0)", "double"),
    ("boolean",),
    ("date", "timestamp"),
)
_TYPES = [sql_type for chain in _TYPE_WIDENING_CHAINS for sql_type in chain] + [
    "string"
]


def infer_column_types(records: DataFrame, array_col: str, n_columns: int) -> list[str]:
    """Return the narrowest type that fits all values at each position of ``array_col``.

    Empty strings are ignored. A position with no non-empty values defaults to string.
    """
    values = records.select(F.posexplode(array_col).alias("place", "text")).filter(
        F.col("text") != ""
    )
    type_masks = dict(
        values.groupBy("place").agg(F.bit_or(_type_bit(F.col("text")))).collect()
    )
    return [
        _resolve_widest_type(type_masks.get(position, 0))
        for position in range(n_columns)
    ]


def _type_bit(text: Column) -> Column:
    checks = {
        sql_type: parse_integer(text, sql_type).isNotNull()
        for sql_type in _TYPE_WIDENING_CHAINS[0][:-1]
    }
    checks["double"] = parse_decimal(text).isNotNull() | matches_fully(
        text, "NaN|[+-]?(Infinity|inf)"
    )
    checks["boolean"] = matches_fully(text, "(?i)true|false")
    checks["date"] = (
        matches_fully(text, _DATE_PATTERN) & text.try_cast("date").isNotNull()
    )
    checks["timestamp"] = (
        matches_fully(text, _DATE_PATTERN + _TIME_PATTERN)
        & text.try_cast("timestamp").isNotNull()
    )
    checks["string"] = F.lit(True)
    return F.coalesce(
        *(F.when(checks[sql_type], 1 << bit) for bit, sql_type in enumerate(_TYPES))
    )


def _resolve_widest_type(type_mask: int) -> str:
    observed_types = [
        sql_type for bit, sql_type in enumerate(_TYPES) if type_mask >> bit & 1
    ]
    can_widen = observed_types and any(
        set(observed_types) <= set(chain) for chain in _TYPE_WIDENING_CHAINS
    )
    return observed_types[-1] if can_widen else "string"
