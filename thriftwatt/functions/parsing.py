"""Strict string parsers that return null for malformed input instead of raising.

Spark's built-in casts are too lenient for source data (they accept `2023` and `2023-1-8 junk` as
dates, `1d` and `NaN` as numbers), so each parser validates the format first and relies on the cast
only to reject out-of-range values.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_COMMON_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}[T ]\d{{2}}:\d{{2}}:\d{{2}}(?:[+-][01]\d:00|Z|)\z"
)
# Capture groups: the local date and time, then the sign, hours and minutes of the UTC offset.
_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}(?:[T ]\d{{2}}:\d{{2}}(?::\d{{2}}(?:\.\d+)?)?|\z))"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?\z"
)
_COMMON_NUMBER_PATTERN = r"^\d{1,30}+(?:[.,]\d*+|)\z"
_NUMBER_PATTERN = r"^[+-]?(?:\d++(?:[{marks}]\d*+)?|[{marks}]\d++)(?:[eE][+-]?\d++)?\z"


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive `expression` so that it is evaluated once per row.

    Catalyst inlines an expression into every pushed-down filter, including the null checks it infers
    from joins, and into each branch of an aggregate. It never inlines through a generator, so
    exploding a single-element array acts as an optimization barrier.
    """
    return F.explode(F.array(expression))


def iso_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def utc_time(text: Column) -> Column:
    """Parse an ISO date or datetime as a UTC `timestamp_ntz`, regardless of the session time zone.

    The time follows a `T` or a space. The offset defaults to UTC and the time to midnight. Nearly all
    feed values have whole seconds and whole-hour offsets, so these use a substring-based fast path.
    """
    offset_hours = F.when(
        F.octet_length(text) == 25, F.substring(text, 20, 3).try_cast("int")
    ).otherwise(0)
    fast_path_ts = F.substring(text, 1, 19).try_cast(
        "timestamp_ntz"
    ) - offset_hours.cast("interval hour")

    local_time, sign, hh, mm = (
        F.regexp_extract(text, _TIMESTAMP_PATTERN, group) for group in (1, 2, 3, 4)
    )
    hh, mm = (F.concat(sign, F.lit("0"), digits).try_cast("int") for digits in (hh, mm))
    fallback_ts = local_time.try_cast("timestamp_ntz") - (hh * 60 + mm).cast(
        "interval minute"
    )
    return F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), fast_path_ts).when(
        text.rlike(_TIMESTAMP_PATTERN), fallback_ts
    )


def utc_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a `timestamp_ntz` literal; plain `lit` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def integer(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("int"))


def long_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))


def is_number(text: Column, *, decimal_comma: bool) -> Column:
    """Check whether `text` is a decimal number without thousands separators."""
    return text.rlike(_NUMBER_PATTERN.format(marks=".," if decimal_comma else "."))


def decimal_number(text: Column) -> Column:
    """Parse a finite double, accepting a decimal point or comma but no thousands separators."""
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    is_finite = is_number(text, decimal_comma=True) & (F.abs(number) < float("inf"))
    return F.when(text.rlike(_COMMON_NUMBER_PATTERN) | is_finite, number)


def plain_text(text: Column) -> Column:
    """Convert empty strings to null and leave other values unchanged."""
    return F.when(text != "", text)
