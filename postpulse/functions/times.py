"""Date and timestamp expressions, all in UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions import ColumnOrName

# Timestamp and month formats used in payloads.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MONTH_FORMAT = "yyyy-MM"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# JSON options that preserve microseconds; Spark's default truncates timestamps to milliseconds.
JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

TimestampLike = str | date


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a timestamp literal. Naive values are UTC, regardless of the system time zone."""
    return F.lit(str(value)).cast("timestamp")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp strictly in `TIME_FORMAT`, returning null for invalid input."""
    return F.regexp_extract(text, _TIME_PATTERN, 0).try_cast("timestamp")


def format_time(time: ColumnOrName) -> Column:
    """Format a timestamp using `TIME_FORMAT`."""
    return F.date_format(time, TIME_FORMAT)


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, rounding down to whole seconds."""
    return F.timestamp_seconds(F.floor(seconds))


def month_key(time: ColumnOrName) -> Column:
    """Format a timestamp's month using `MONTH_FORMAT`."""
    return F.date_format(time, MONTH_FORMAT)


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(time), "week")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)
