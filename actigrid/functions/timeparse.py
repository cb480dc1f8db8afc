"""Parsing of the sensor's local time text, `YYYY-MM-DDTHH:MM:SS±HHMM`.

The recordings carry local wall-clock time with its UTC offset.  Features follow the
wall clock, so the offset is dropped for `event_start`; durations and instants use the
offset so that daylight-saving changes do not distort them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(text: str | Column) -> Column:
    """Local wall-clock time as timestamp_ntz; null when the text is not a valid time."""
    t = _col(text)
    return F.when(t.rlike(LOCAL_TIME_PATTERN),
                  F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def is_valid_local_time(text: str | Column) -> Column:
    """True when the text has the expected shape and names a real date and time."""
    return wall_time(text).isNotNull()


def utc_offset_minutes(text: str | Column) -> Column:
    """Signed offset in minutes: -0400 gives -240, +0530 gives 330."""
    t = _col(text)
    sign = F.when(F.substring(t, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(t, 21, 2).try_cast("int")
    minutes = F.substring(t, 23, 2).try_cast("int")
    return F.when(t.rlike(LOCAL_TIME_PATTERN), sign * (hours * 60 + minutes))


def seconds_since_epoch(ts: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a timestamp_ntz, as a bigint.

    Built from the date and the time of day, which no session time zone can shift.
    """
    t = _col(ts)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def start_of_hour(ts: str | Column) -> Column:
    """The full hour at or before a timestamp_ntz, whatever the session time zone."""
    t = _col(ts)
    return t - F.make_dt_interval(mins=F.minute(t), secs=F.second(t))


def instant_seconds(text: str | Column) -> Column:
    """The moment the local time denotes, in seconds since the UTC epoch."""
    return seconds_since_epoch(wall_time(text)) - utc_offset_minutes(text).cast("bigint") * 60
