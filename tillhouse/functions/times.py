"""Arithmetic on timezone-naive timestamps.

`unix_micros`, `date_trunc` and `timestamp_diff` convert through the session time zone, so their results
shift around daylight saving transitions. These helpers use interval arithmetic instead.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import TIMESTAMP

MICROS_PER_HOUR = 3_600_000_000

_EPOCH = datetime(1970, 1, 1)
# Epoch seconds at the start of year 1 (inclusive) and the end of year 9999 (exclusive).
_CALENDAR_START = -62_135_596_800
_CALENDAR_END = 253_402_300_800


def timestamp(dt: datetime) -> Column:
    return F.lit(dt.isoformat(" ")).cast(TIMESTAMP)


def hours(count: int) -> Column:
    return F.expr(f"INTERVAL {count} HOURS")


def microsecond() -> Column:
    return F.expr("INTERVAL 1 MICROSECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def to_epoch_seconds(time: Column) -> Column:
    return seconds_between(timestamp(_EPOCH), time)


def epoch_micros(time: Column) -> Column:
    return F.call_function("div", time - timestamp(_EPOCH), microsecond())


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, preserving fractional seconds. Return null outside years 1 to 9999."""
    in_range = (seconds >= _CALENDAR_START) & (seconds < _CALENDAR_END)
    return F.when(in_range, timestamp(_EPOCH) + F.make_dt_interval(secs=seconds))


def to_instant(time: Column, time_zone: str) -> Column:
    """Convert a local timestamp in `time_zone` to an instant."""
    return F.timestamp_micros(
        epoch_micros(F.convert_timezone(F.lit(time_zone), F.lit("UTC"), time))
    )


def to_local_time(instant: Column, time_zone: str) -> Column:
    """Convert an instant to a local timestamp in `time_zone`."""
    return F.convert_timezone(
        F.lit("UTC"),
        F.lit(time_zone),
        timestamp(_EPOCH) + microsecond() * F.unix_micros(instant),
    )


def day_of(time: Column | str) -> Column:
    return (F.col(time) if isinstance(time, str) else time).cast("date")


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Check whether a date column is in `days`. A single SQL expression is fast to build even for years of dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"{column} IN ({date_literals})") if days else F.lit(False)


def hour_start(time: Column) -> Column:
    return day_of(time).cast(TIMESTAMP) + F.make_dt_interval(hours=F.hour(time))


def campaign_start() -> Column:
    """Return the campaign start time, `expiredate` minus `expiretime` seconds. It may equal the expiry time."""
    return from_epoch_seconds(
        to_epoch_seconds(F.col("expiredate")) - F.col("expiretime")
    )
