"""Arithmetic on UTC wall-clock times (``timestamp_ntz``).

``date_trunc``, ``unix_micros`` and casts between timestamp types all use the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    timestamp_millis,
    trunc,
    unix_micros,
    weekday,
    when,
)
from pyspark.sql.types import TimestampType

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1)
# About 73,000 years. Within this bound, timestamp differences and offsets cannot overflow.
MAX_EPOCH_MILLIS = 2**61 // 1000


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(timezone.utc))


def at(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC."""
    return lit(to_naive_utc(dt).isoformat(sep=" ")).cast("timestamp_ntz")


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    dividend = _to_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def to_epoch_units(ts: Column | str, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` periods between the Unix epoch and ``ts``."""
    micros = call_function("div", _to_column(ts) - at(EPOCH), lit(MICROSECOND))
    return micros if unit == MICROSECOND else floor_div(micros, unit // MICROSECOND)


def from_epoch_units(count: Column | str, unit: timedelta) -> Column:
    """Return the timestamp ``count`` periods of ``unit`` after the Unix epoch."""
    return at(EPOCH) + lit(unit) * _to_column(count)


def hour_of(ts: Column | str) -> Column:
    """Truncate ``ts`` to the hour."""
    return from_epoch_units(to_epoch_units(ts, HOUR), HOUR)


def day_of(ts: Column | str) -> Column:
    return _to_column(ts).cast("date")


def week_of(ts: Column | str) -> Column:
    """Return the Monday on or before the date of ``ts``."""
    return trunc(day_of(ts), "week")


def is_weekend(ts: Column | str) -> Column:
    return weekday(day_of(ts)) >= 5


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (
        call_function("div", _to_column(end) - _to_column(start), lit(MICROSECOND))
        / 1e6
    )


def instant_from_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a ``timestamp``, or null beyond :data:`MAX_EPOCH_MILLIS`."""
    millis = _to_column(millis)
    return timestamp_millis(
        when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)
    )


def instant_to_utc(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return from_epoch_units(unix_micros(instant), MICROSECOND)


def utc_column(rows: DataFrame, col_name: str) -> Column:
    """Return a column of either timestamp type as ``timestamp_ntz`` in UTC."""
    return (
        instant_to_utc(col_name)
        if rows.schema[col_name].dataType == TimestampType()
        else col(col_name)
    )


def in_time_range(
    rows: DataFrame, col_name: str, start: datetime, end: datetime
) -> Column:
    """Build ``start <= col_name < end``, casting the bounds to the column's type to allow predicate pushdown."""
    lower_bound, upper_bound = (
        lit(f"{to_naive_utc(bound).isoformat()}Z").cast(rows.schema[col_name].dataType)
        for bound in (start, end)
    )
    return (col(col_name) >= lower_bound) & (col(col_name) < upper_bound)
