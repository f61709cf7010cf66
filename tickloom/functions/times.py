"""Date and time helpers for the exchange's local time.

Timestamps are timezone-naive wall-clock times. Spark's usual helpers (``date_format``,
``date_trunc``, ``timestampdiff``) convert them through the session time zone and shift those that
fall into a daylight-saving gap. The expressions here use interval arithmetic to avoid that.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import div

UTC_OFFSET_HOURS = 7
OPENING_HOUR = 9
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_VALID_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def exchange_now() -> datetime:
    """Return the current exchange time as a naive datetime."""
    return datetime.now(timezone(timedelta(hours=UTC_OFFSET_HOURS))).replace(
        tzinfo=None
    )


def local_time(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, converting timezone-aware input to exchange time."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone(timedelta(hours=UTC_OFFSET_HOURS)))
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr("INTERVAL '1' SECOND") * count


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return div(end - start, F.expr(_MICROSECOND))


def epoch_micros(ts: Column) -> Column:
    """Convert a naive timestamp to microseconds since the epoch, preserving sort order."""
    return micros_between(F.expr(_EPOCH), ts)


def epoch_seconds(ts: Column) -> Column:
    """Convert a naive timestamp to whole seconds since the epoch."""
    return div(epoch_micros(ts), MICROS_PER_SECOND)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a naive timestamp; the inverse of :func:`epoch_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def to_event_time(ts: Column) -> Column:
    """Interpret a naive timestamp as UTC, since watermarks require timezone-aware timestamps."""
    return F.timestamp_micros(epoch_micros(ts))


def from_event_time(event_time: Column) -> Column:
    """Convert an event time to a naive timestamp; the inverse of :func:`to_event_time`."""
    return from_epoch_micros(F.unix_micros(event_time))


def is_valid_time(time_str: Column) -> Column:
    """Check whether the string is exactly ``HH:mm:ss``, from 00:00:00 to 23:59:59."""
    return time_str.rlike(_VALID_TIME_PATTERN)


def second_of_day(time_str: Column) -> Column:
    """Convert a valid ``HH:mm:ss`` string to seconds since midnight."""
    hour, minute, second = (
        F.substring(time_str, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return hour * 3600 + minute * 60 + second


def timestamp_at_second(day: Column, second: Column) -> Column:
    """Return the naive timestamp ``second`` seconds after midnight on ``day``."""
    return day.cast("timestamp_ntz") + seconds(second)


def tick_timestamp(trade_date: Column, time_str: Column) -> Column:
    """Combine a trade date and a time of day into a timestamp; null if the time is invalid."""
    return F.when(
        is_valid_time(time_str),
        timestamp_at_second(trade_date, second_of_day(time_str)),
    )


def to_utc(ts: Column) -> Column:
    """Convert exchange time to a naive UTC timestamp."""
    return ts - seconds(UTC_OFFSET_HOURS * 3600)


def plain_trade_date(run_ts: Column, opening_hour: int = OPENING_HOUR) -> Column:
    """Derive the trade date without a calendar. Handles overnight runs, not weekends or holidays."""
    return (run_ts - seconds(opening_hour * 3600)).cast("date")
