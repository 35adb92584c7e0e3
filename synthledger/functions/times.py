"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

`date_trunc`, `timestampdiff` and casts to `timestamp` use the session time zone and shift values
that fall in a daylight saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import extract, floor, lit, unix_seconds

TimeLike = dt.datetime | dt.date | str

EPOCH = dt.datetime(1970, 1, 1)


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def as_utc(moment: TimeLike) -> dt.datetime:
    """Convert a datetime, date (at midnight) or ISO 8601 string to a naive UTC datetime."""
    parsed = dt.datetime.fromisoformat(
        moment if isinstance(moment, str) else moment.isoformat()
    )
    return (
        parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def timestamp_literal(moment: TimeLike) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add an integer number of seconds to `timestamp`."""
    return timestamp + seconds.cast("interval second")


def to_utc_second(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to UTC `timestamp_ntz`, truncated to the second."""
    return add_seconds(timestamp_literal(EPOCH), unix_seconds(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def millis_between(start: Column, end: Column) -> Column:
    """Return `end - start` in whole milliseconds, rounded down."""
    return floor(seconds_between(start, end) * 1000).cast("bigint")


def truncate_to_second(timestamp: Column) -> Column:
    """Truncate `timestamp` to the second."""
    return timestamp - (extract(lit("SECOND"), timestamp) % 1).cast("interval second")
