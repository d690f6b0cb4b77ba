"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``timestampdiff``, ``date_format`` and ``date_trunc`` convert these values through the session time
zone, which shifts timestamps in a daylight-saving gap by an hour. These helpers use intervals and
casts instead, so their results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    make_date,
    month,
    pmod,
    timestamp_add,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_EARLIEST_MILLIS = -62_135_596_800_000
_LATEST_MILLIS = 253_402_300_799_999


def utc_literal(text: str) -> Column:
    """Build a UTC timestamp literal from a string like ``2023-01-01`` or ``2023-01-01 06:30:00``."""
    return lit(text).cast("timestamp_ntz")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def elapsed(unit: str, start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole units (MICROSECOND to DAY), truncated toward zero."""
    return integer_divide(end - start, expr(f"INTERVAL 1 {unit}"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 UTC."""
    return elapsed("MICROSECOND", utc_literal("1970-01-01"), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC timestamp; the inverse of :func:`epoch_micros`."""
    return timestamp_add("MICROSECOND", micros, utc_literal("1970-01-01"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null outside the years 1 to 9999."""
    valid_millis = when(millis.between(_EARLIEST_MILLIS, _LATEST_MILLIS), millis)
    return timestamp_add("MILLISECOND", valid_millis, utc_literal("1970-01-01"))


def divide_to_two_decimals(value: Column, divisor: int) -> Column:
    """Divide an integer to two decimal places, rounding half away from zero.

    Rounding uses integer arithmetic to avoid floating-point error: 2124 / 1440 is exactly 1.475,
    but a calculation in doubles can fall just short of such a tie.
    """
    rounding_offset = when(value < 0, -divisor).otherwise(divisor)
    return integer_divide(value * 200 + rounding_offset, 2 * divisor) / 100.0


def month_index(timestamp: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return (year(timestamp) * 12 + month(timestamp) - 1).cast("bigint")


def month_start(index: Column) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return make_date(integer_divide(index, 12), index % 12 + 1, lit(1))


def open_year() -> Column:
    """Return the UTC year a request was opened, aliased as ``open_year``."""
    return expr("cast(year(open_datetime) as bigint) as open_year")


def open_month() -> Column:
    """Return the UTC month (1 to 12) a request was opened, aliased as ``open_month``."""
    return expr("cast(month(open_datetime) as bigint) as open_month")


def minutes_open() -> Column:
    """Return the whole minutes a request was open; negative if it closed before it opened."""
    return elapsed("MINUTE", col("open_datetime"), col("closed_datetime"))


def resolution_minutes() -> Column:
    """Return :func:`minutes_open` if the request closed at or after its open time, else null."""
    return when(col("closed_datetime") >= col("open_datetime"), minutes_open())
