"""Integer epoch arithmetic with nanosecond precision, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, to_column

MICROS_PER_SECOND = 1_000_000
NANOS_PER_SECOND = 1_000_000_000
NANOS_PER_MILLI = 1_000_000

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. The datetime must be timezone-aware."""
    return (dt - EPOCH) // timedelta(microseconds=1)


def to_epoch_nanos(dt: datetime) -> int:
    return to_epoch_micros(dt) * 1000


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that supports Parquet predicate pushdown."""
    return F.timestamp_micros(F.lit(to_epoch_micros(dt)))


def floor_to(value: ColumnOrName, unit: int) -> Column:
    """Round the value down to a multiple of `unit`."""
    return to_column(value) - F.pmod(value, F.lit(unit))


def ceil_to(value: ColumnOrName, unit: int) -> Column:
    """Round the value up to a multiple of `unit`."""
    return ceil_div(value, unit) * unit


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Using `/` would cast to double and lose precision."""
    return F.call_function("div", value, F.lit(divisor)) - (
        to_column(value) % divisor < 0
    ).cast("int")


def ceil_div(value: ColumnOrName, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor)) + (
        to_column(value) % divisor > 0
    ).cast("int")


def to_nanos(ts: ColumnOrName) -> Column:
    return F.unix_micros(ts) * 1000


def from_nanos(nanos: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to the microsecond."""
    return F.timestamp_micros(floor_div(nanos, 1000))


def utc_day(ts: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(ts), DAY * MICROS_PER_SECOND).cast("int")
    )


def floor_time(ts: ColumnOrName, seconds: int) -> Column:
    """Return the start of the epoch-aligned interval [start, start + seconds) containing `ts`."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), seconds * MICROS_PER_SECOND))


def ceil_time(ts: ColumnOrName, seconds: int) -> Column:
    """Return the end of the epoch-aligned interval (end - seconds, end] containing `ts`."""
    return F.timestamp_micros(ceil_to(F.unix_micros(ts), seconds * MICROS_PER_SECOND))


def first_step(nanos: ColumnOrName, step_seconds: int) -> Column:
    """Return the first step boundary at or after `nanos`, in epoch seconds."""
    return ceil_div(nanos, step_seconds * NANOS_PER_SECOND) * step_seconds


def steps_covering(
    start_step: ColumnOrName, step_seconds: int, range_seconds: int
) -> Column:
    """Return the steps t (epoch seconds) whose window (t - range_seconds, t] contains a timestamp.

    `start_step` is the result of `first_step` for that timestamp.
    """
    if range_seconds <= 0 or range_seconds % step_seconds:
        raise ValueError(
            f"a range of {range_seconds} s is not a whole number of {step_seconds} s steps"
        )
    return F.sequence(
        start_step,
        to_column(start_step) + (range_seconds - step_seconds),
        F.lit(step_seconds),
    )
