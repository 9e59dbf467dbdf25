"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    trunc,
)

from tallyhouse.functions.text import quoted

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros_to_datetime(unix_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Collecting a timestamp directly would give naive local time."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=unix_micros)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor_div(F.unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down; negative if ``end`` is earlier."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def gap_exceeds_hours(start: Column | str, end: Column | str, hours: int) -> Column:
    """Check whether ``end`` is more than ``hours`` after ``start``."""
    return F.unix_micros(end) - F.unix_micros(start) > hours * MICROS_PER_HOUR


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date column is in ``dates``, using a predicate that can be pushed down to the scan."""
    literals = _date_literals(dates)
    return expr(f"{quoted(column)} IN ({literals})" if literals else "false")


def days_array(dates: Iterable[date]) -> Column:
    """Build an ``array<date>`` literal that keeps its type even when empty."""
    return expr(f"CAST(array({_date_literals(dates)}) AS array<date>)")


def _date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in dates)
