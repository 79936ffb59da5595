"""Conversions between epoch values and UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    expr,
    lit,
    month,
    when,
    year,
)

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR

# Supported timestamp range: the start of year 1 through the end of year 9999.
MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000
MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def epoch_micros(timestamp: Column) -> Column:
    return call_function("div", timestamp - expr(EPOCH_SQL), expr(MICROSECOND_SQL))


def epoch_millis(timestamp: Column) -> Column:
    return floor_divide(epoch_micros(timestamp), 1000)


def from_epoch_micros(micros: Column) -> Column:
    return expr(EPOCH_SQL) + expr(MICROSECOND_SQL) * micros


def try_from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or return null outside the years 1 to 9999."""
    return when(
        micros.between(MIN_TIMESTAMP_MICROS, MAX_TIMESTAMP_MICROS),
        from_epoch_micros(micros),
    )


def is_valid_capture_time(millis: Column) -> Column:
    """Check whether epoch milliseconds fall within the years 1970 to 9999."""
    return millis.between(0, MAX_TIMESTAMP_MICROS // 1000)


def period_start(millis: Column, period_millis: int) -> Column:
    """Return the start timestamp of the fixed-length period (e.g. second or hour) containing `millis`."""
    return from_epoch_micros(
        floor_divide(millis, period_millis) * (period_millis * 1000)
    )


def format_epoch_millis(millis: Column) -> Column:
    """Format epoch milliseconds as `yyyy-MM-dd HH:mm:ss` in UTC, truncating fractional seconds."""
    return period_start(millis, 1000).cast("string")


def utc_date(millis: Column) -> Column:
    """Return the UTC date of a capture time, or null if the capture time is invalid."""
    days = call_function("div", millis, lit(MILLIS_PER_DAY))
    return when(is_valid_capture_time(millis), date_from_unix_date(days.cast("int")))


def capture_date_parts(millis: Column) -> dict[str, Column]:
    """Derive a lake row's date columns: fractional epoch seconds and the UTC year, month and day."""
    date = utc_date(millis)
    return {
        "ts_unix": millis / 1000,
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
    }


def timestamp_literal(moment: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal. Naive datetimes are treated as UTC."""
    return lit(_to_naive_utc(moment).isoformat(" ")).cast("timestamp_ntz")


def millis_of(moment: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    return (_to_naive_utc(moment) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def _to_naive_utc(moment: datetime) -> datetime:
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment
