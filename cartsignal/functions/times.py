"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(dt: date | datetime) -> datetime:
    """Convert to a timezone-aware UTC datetime. Naive datetimes are treated as UTC, and dates as midnight UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time.min)
    return (
        dt.replace(tzinfo=timezone.utc)
        if dt.tzinfo is None
        else dt.astimezone(timezone.utc)
    )


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def from_epoch_micros(micros: int) -> datetime:
    return _EPOCH + micros * MICROSECOND


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + offset * DAY for offset in range((end_date - start_date).days + 1)
    ]


def timestamp_literal(dt: date | datetime) -> Column:
    """Create a timestamp literal that supports Parquet predicate pushdown."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(dt) - _EPOCH)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of the given duration between the epoch and the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate the timestamp to the start of its UTC minute, hour or other fixed-length period."""
    return F.timestamp_micros(period_number(timestamp, duration) * to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_micros(F.unix_date(day) * to_micros(DAY))


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format the timestamp in UTC using a Spark datetime pattern, which must not produce a double quote."""
    # Unlike date_format, to_json accepts an explicit time zone.
    as_json = F.to_json(
        F.array(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"}
    )
    return F.split_part(as_json, F.lit('"'), F.lit(2))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return micros_between(start, end) / to_micros(SECOND)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded down."""
    return floor_div(micros_between(start, end), to_micros(SECOND))
