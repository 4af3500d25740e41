"""Durations and UTC calendar fields that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldlane.functions.numeric import column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, rounding down."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(hour: Column | str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(column(hour) * SECONDS_PER_HOUR)
