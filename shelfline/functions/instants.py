"""Helpers for timezone-naive timestamps (`timestamp_ntz`) and half-open validity intervals.

Several Spark time functions (`date_trunc`, `timestampdiff`, `date_format`, datetime literals) convert through
the session time zone and shift values that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# End timestamp shown in reports for open-ended intervals.
OPEN_END_SENTINEL = datetime(9999, 12, 31)

_EPOCH = datetime(1970, 1, 1)


def instant(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal, or a typed null for `None`."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def timestamp_array(timestamps: Iterable[datetime]) -> Column:
    """Return an `array<timestamp_ntz>` literal."""
    return F.lit([timestamp.isoformat() for timestamp in timestamps]).cast(
        "array<timestamp_ntz>"
    )


def max_timestamp() -> Column:
    """Return a timestamp later than any in the data, used to sort open-ended intervals after closed ones."""
    return F.lit("200000-01-01").cast("timestamp_ntz")


def end_or_sentinel(end: Column | str) -> Column:
    """Return the interval end, replacing null with `OPEN_END_SENTINEL`."""
    return F.coalesce(end, instant(OPEN_END_SENTINEL))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed duration in seconds, treating every day as 24 hours."""
    return (end - start).cast("decimal(19,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch as a double. The conversion is monotonically non-decreasing."""
    return seconds_between(instant(_EPOCH), timestamp).cast("double")


def start_of_day(timestamp: Column) -> Column:
    """Truncate a timestamp or date to midnight."""
    return timestamp.cast("date").cast("timestamp_ntz")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(timestamp, F.hour(timestamp))


def at_hour(day: Column, hour: Column | int) -> Column:
    """Return the timestamp at the start of `hour` on `day`."""
    return start_of_day(day) + F.make_dt_interval(hours=F.lit(hour))


def valid_at(timestamp: Column) -> Column:
    """Whether `[valid_from, valid_to)` holds the instant. A null end is open; a null start never holds."""
    end = F.col("valid_to")
    return (F.col("valid_from") <= timestamp) & (end.isNull() | (end > timestamp))


def has_nonempty_interval() -> Column:
    """Whether `[valid_from, valid_to)` holds any instant, so is neither empty, inverted nor without start."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    return start.isNotNull() & (end.isNull() | (end > start))
