"""Date and time expressions. None raises on malformed input or uses the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from downrange.functions.text import map_literal, matches_fully

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_SECONDS_PER_DAY = 86_400
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"
)
_DAY_MONTH_YEAR_PATTERN = r"\A(\d{1,2})[ \u00a0]([A-Za-z]+)[ \u00a0](\d{4})\z"

# Regexes for common date formats, mapped to their (year, month, day) capture groups.
_DATE_PATTERNS = {
    r"\A(\d{1,2})[\s.]+([A-Za-z]+|\d{1,2})[\s.]+(\d{4})": (3, 2, 1),
    r"\A([A-Za-z]+)\.?\s(\d{1,2}),?\s(\d{4})": (3, 1, 2),
    r"\A(\d{4})-(\d\d)-(\d\d)": (1, 2, 3),
}


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp with an offset; return null if it is partial or invalid."""
    return F.when(
        matches_fully(text, _ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz")
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def parse_day_month_year(text: Column) -> Column:
    """Parse a date such as '4 June 2010'; return null for other formats and invalid dates."""
    day, month_name, year = (
        F.regexp_extract(text, _DAY_MONTH_YEAR_PATTERN, group) for group in (1, 2, 3)
    )
    month = F.array_position(F.lit(list(MONTH_NAMES)), month_name)
    return F.concat_ws("-", year, month, day).try_cast("date")


def parse_leading_date(text: Column) -> Column:
    """Parse the date that starts a string: 4 June 2010, Jun 4, 2010, 04.06.2010 or 2010-06-04."""
    names = [name.lower() for name in MONTH_NAMES]
    months = map_literal(
        {key: n for n, name in enumerate(names, 1) for key in (name, name[:3])}
    )

    def parse_format(pattern: str, groups: tuple[int, int, int]) -> Column:
        year, month, day = (F.regexp_extract(text, pattern, group) for group in groups)
        month_number = F.coalesce(
            month.try_cast("int"), months[F.lower(month)], F.lit(0)
        )
        return F.concat_ws("-", year, month_number, day).try_cast("date")

    return F.coalesce(
        *(parse_format(*date_format) for date_format in _DATE_PATTERNS.items())
    )


def to_utc_timestamp_from_parts(date: Column, time: Column) -> Column:
    """Combine a date with an 'HH:mm' or 'HH:mm:ss' UTC time; return null for other formats."""
    hms = F.rpad(time, len("HH:mm:ss"), ":00")
    timestamp = F.concat(date.cast("string"), F.lit("T"), hms, F.lit("Z")).try_cast(
        "timestamp_ltz"
    )
    return F.when(matches_fully(time, _HOUR_MINUTE + r"(?::[0-5]\d)?"), timestamp)
