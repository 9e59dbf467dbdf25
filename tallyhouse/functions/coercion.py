"""Strict conversions from strings to column types. Each returns null for invalid input.

Plain casts are too lenient for loading: they truncate ``2.5`` to 2 and parse ``2024`` as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    when,
)

_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP = rf"{_DATE}(?:[ T]{_HOURS_MINUTES}:[0-5][0-9](?:Z|[+-]{_HOURS_MINUTES})?)?"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_number(text: Column) -> Column:
    """Check whether the text is a valid JSON number."""
    return _full_match(text, _NUMBER)


def truncate_number(number: Column, precision: int) -> Column:
    """Truncate a JSON number of any length or exponent towards zero, keeping ``precision`` significant digits.

    The input and the result round to the same integer, provided it has fewer than ``precision`` digits.
    """
    int_part, fraction, exponent = (
        regexp_extract(number, r"(\d+)\.?(\d*)[eE]?(.*)", group) for group in (1, 2, 3)
    )
    significand = regexp_replace(concat(int_part, fraction), r"\A0+", "")
    magnitude = (
        F.length(significand)
        - F.length(fraction)
        + coalesce(exponent.try_cast("double"), lit(0))
    )
    # Outside these bounds a number rounds to 0 or overflows every integer type.
    clamped_exponent = least(greatest(magnitude, lit(-1)), lit(25)).cast("int")
    sign = when(number.startswith("-"), "-").otherwise("")
    return format_string(
        "%s0.%s0e%d", sign, substring(significand, 1, precision), clamped_exponent
    )


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Round a JSON number to the nearest integer, ties away from zero. Return null if it overflows ``data_type``."""
    direct_cast = text.try_cast(data_type)
    rounded = truncate_number(text, 25).try_cast("decimal(20,0)").try_cast(data_type)
    return when(direct_cast.cast("string") == text, direct_cast).when(
        is_number(text), rounded
    )


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(_full_match(text, _DATE), text.try_cast("date"))


def to_instant(text: Column, source_tz: str = "UTC") -> Column:
    """Parse a timestamp: ``yyyy-MM-dd``, optionally with `` HH:mm:ss`` or ``THH:mm:ss`` and then ``Z`` or ``+HH:mm``.

    A date without a time means midnight, and text without ``Z`` or an offset is interpreted in ``source_tz``.
    """

    def parse_hh_mm_as_seconds(start: int) -> Column:
        return (
            substring(text, start, 2).cast("int") * 3600
            + substring(text, start + 3, 2).cast("int") * 60
        )

    # Use epoch arithmetic, because Spark's timestamp functions would apply the session's daylight saving time.
    midnight = (
        unix_date(substring(text, 1, 10).try_cast("date")).cast("bigint") * 86_400
    )
    time_of_day = parse_hh_mm_as_seconds(12) + substring(text, 18, 2).cast("int")
    offset = when(text.contains("+"), 1).otherwise(-1) * parse_hh_mm_as_seconds(21)
    length = F.length(text)
    instant = timestamp_seconds(
        midnight
        + when(length > len("yyyy-MM-dd"), time_of_day).otherwise(0)
        - when(length > len("yyyy-MM-ddTHH:mm:ssZ"), offset).otherwise(0)
    )
    if source_tz != "UTC":
        has_zone = length > len("yyyy-MM-ddTHH:mm:ss")
        instant = when(has_zone, instant).otherwise(
            to_utc_timestamp(instant, source_tz)
        )
    return when(_full_match(text, _TIMESTAMP), instant)
