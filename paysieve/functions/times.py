"""Time arithmetic on naive UTC timestamps (`timestamp_ntz`).

All results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_now() -> datetime:
    """Return the current system time as a naive UTC datetime, matching the timestamps in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def executor_timestamp() -> Column:
    """Return the executor's wall-clock time for each row. Spark's `current_timestamp` is fixed for a whole query."""
    epoch_millis = F.reflect(
        F.lit("java.lang.System"), F.lit("currentTimeMillis")
    ).cast("bigint")
    return to_naive_utc(F.timestamp_millis(epoch_millis))


def timestamp_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_naive_utc(instant: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return timestamp_literal(datetime(1970, 1, 1)) + F.unix_micros(instant) * F.lit(
        timedelta.resolution
    )


def from_naive_utc(time: Column | str) -> Column:
    """Convert a naive UTC timestamp to a timezone-aware timestamp. Inverse of `to_naive_utc`."""
    return F.timestamp_micros(
        floor_divide_interval(
            _to_column(time) - timestamp_literal(datetime(1970, 1, 1)),
            timedelta.resolution,
        )
    )


def day_of(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(time).cast("date")


def start_of(day: Column | str) -> Column:
    """Return midnight at the start of a day."""
    return _to_column(day).cast("timestamp_ntz")


def end_of_day(day: Column | str) -> Column:
    """Return midnight at the start of the following day."""
    return start_of(day) + F.lit(DAY)


def time_of_day(time: Column | str) -> Column:
    """Return the interval elapsed since midnight."""
    return _to_column(time) - start_of(day_of(time))


def floor_divide_interval(interval: Column, step: timedelta | Column) -> Column:
    """Return the number of whole steps in an interval."""
    return F.call_function("div", interval, F.lit(step))


def time_bucket_index(time: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size bucket containing a timestamp. Buckets of up to a day align with midnight."""
    return floor_divide_interval(
        _to_column(time) - timestamp_literal(datetime.min), bucket_size
    )


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return floor_divide_interval(interval, timedelta.resolution) / 1e6


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
